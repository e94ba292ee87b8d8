"""Readers and writers: object listings, ZIP archives, uniform CSV outputs and stored tables."""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
