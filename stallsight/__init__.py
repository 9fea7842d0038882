"""Catalogue preparation, image search and recommendations for a second-hand listings site, on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle helpers by value with each task, so executors need NumPy and PyArrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
