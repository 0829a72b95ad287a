"""Forecasting models.

Spark builds, partitions and merges the training data; NumPy solves the remaining small dense problem
in each task. This package is pickled by value, so it does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
