"""Tickloom: VWAP bars, price lines and market analytics over trade ticks, on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few NumPy kernels by value with their tasks, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
