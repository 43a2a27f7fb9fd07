"""Operators that prepare text corpora for language-model training.

Each module is one operator with a general interface over DataFrames, plus the query that
applies it to the stored tables. Nothing outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the job, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
