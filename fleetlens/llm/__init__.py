"""Preparing text collections for language-model training.

Each module holds one operator that takes and returns DataFrames; ``jobs``
applies them to the tables of a folder. The package is sent to the Python
workers by value, so executors need no installed copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
