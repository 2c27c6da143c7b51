"""Models trained on the price history."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy routines by value so they ship with each task and executors don't need quotemill installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
