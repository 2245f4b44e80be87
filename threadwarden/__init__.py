"""Clean, score and monitor user comments with Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Tasks run little Python code, so pickle it by value to avoid installing the package on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
