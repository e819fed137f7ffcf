"""Operators that prepare text corpora for language-model training.

Each module holds one operator as a function from DataFrames to a DataFrame,
plus a job that applies it to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks are sent with the job, so executors need no
# installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
