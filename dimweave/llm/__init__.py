"""Operators that prepare text corpora for training language models.

Each operator takes a DataFrame of documents, names its ID and text columns by
parameter, and ignores every other column, so extra columns cannot clash.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel with the tasks, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
