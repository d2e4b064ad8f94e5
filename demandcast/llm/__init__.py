"""Text corpus preparation for language-model training.

Each operator is a module of DataFrame functions; ``jobs`` applies them to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors only need its dependencies installed, not the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
