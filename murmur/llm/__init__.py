"""Operators that prepare text for training language models.

Each module holds one operator and the query that applies it to a stored
table.  Nothing outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# Tasks get this package's functions by value, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
