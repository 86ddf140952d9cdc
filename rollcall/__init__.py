"""Rollcall: build a queryable history from monthly taxpayer listings with Spark."""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
