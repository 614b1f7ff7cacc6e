"""Prepare a text corpus for language model training.

Nothing else in the library depends on this package. Its executor-side helpers are pickled by value,
so executors need the third-party libraries but do not need ``longshot`` installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
