"""Operators that prepare a text corpus for training a language model. Nothing else in the library depends on them."""

import sys

from pyspark import cloudpickle

# Pickle UDF code by value so that it ships with each task and executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
