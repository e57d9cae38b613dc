"""Text corpus preprocessing for language model training.

Each operator is a module that takes and returns DataFrames; ``jobs`` applies them to stored tables.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle UDFs and their helpers by value, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
