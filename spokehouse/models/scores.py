"""Out-of-sample model evaluation against a simple baseline."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.scratch import materialize_with_metrics

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Evaluation:
    """Predictions with mean holdout errors for the model and baseline. Errors are None if there are no holdout rows."""

    predictions: DataFrame
    error: float | None
    baseline_error: float | None


def is_holdout_day(date: Column | str) -> Column:
    """Return whether the date is in the holdout set (every fifth day of the month)."""
    return F.dayofmonth(date) % 5 == 0


def evaluate(
    title: str,
    scored: DataFrame,
    columns: Sequence[str],
    error: Column,
    baseline_error: Column,
) -> Evaluation:
    """Materialize scored rows, log the mean model and baseline errors from the same pass, and select `columns`."""
    materialized, metrics = materialize_with_metrics(
        scored, error=F.avg(error), baseline_error=F.avg(baseline_error)
    )
    log.info(
        "%s: model %s, baseline %s", title, metrics["error"], metrics["baseline_error"]
    )
    return Evaluation(materialized.select(*columns), **metrics)
