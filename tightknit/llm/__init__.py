"""Operators that turn raw pages and documents into training data for language models.

Each module contains one Spark job. The array routines that its tasks run on bounded batches are in ``kernels``.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
