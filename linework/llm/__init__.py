"""Operators for preparing language-model training data, built on Spark DataFrames.

Each module holds one operator: a general function on DataFrames and, below it, the job
that runs it over the tables of a folder. Nothing outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to Python workers as they are, so executors need the
# libraries that the functions use but not this one.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
