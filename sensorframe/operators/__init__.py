"""Reusable DataFrame transformations for keyed time series, parameterized by key and column names."""

import sys

from pyspark import cloudpickle

# Pickle the operators' functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
