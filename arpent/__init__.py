"""Statistics, quality checks and map exports for large polygon layers, on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package by value, so executors need NumPy and Arrow installed but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
