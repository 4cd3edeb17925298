"""Operators that turn a raw text corpus into training data for language models.

Each module contains one operator or shared helper; `queries` applies the operators to a directory
of Parquet tables. Nothing outside this package depends on it.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
