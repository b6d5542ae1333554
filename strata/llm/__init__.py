"""Preparing text corpora for language-model training.

Each module holds one operator over a table of texts, and ``plans`` applies them to the tables
of one data folder.  Every operator selects the columns it needs by name, so further columns
may have any name, also one that the operator uses for its own results.
"""

import sys

from pyspark import cloudpickle

# Python workers get these functions by value and need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
