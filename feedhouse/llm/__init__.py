"""Corpus preparation for language model training: filtering, deduplication, scoring, encoding and sharding.

Every operator takes DataFrames and returns a DataFrame. Operators that add columns preserve all input rows and
all other columns; an output column overwrites an input column of the same name. Nothing else in the library
depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that its code ships with the tasks and executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
