"""Operators that prepare large text collections for language-model training.

Functions of this package run inside Spark tasks. They are sent to the
executors by value, so executors need not have the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
