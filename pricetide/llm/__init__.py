"""Operators that prepare text for training language models. Nothing else in the library depends on them.

See `README.md` in this package for each operator's description and usage.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that its code ships with tasks and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
