"""Text preprocessing for LLM training: filtering, scoring, deduplication, mixing, search and tokenisation.

Conventions shared by all document operators:

- They read the `doc_id` and `text` columns and never truncate the text. Null text is treated as empty.
- Results depend on a row's text, not its id, so null and duplicate ids are safe. Duplicate input rows
  produce duplicate output rows, and empty input produces empty output.
- `keep` lists the input columns to pass through. On a name collision, the output column takes
  precedence. All other input columns are ignored, regardless of name.
- The input is scanned multiple times and recomputed on executor loss. It should be a materialised table, so that
  every scan returns the same rows in the same order.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
