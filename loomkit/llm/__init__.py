"""Operators that prepare a text corpus for language-model training.

Each module holds one operator with its own interface; ``queries`` applies them to the tables of
a folder. Steps that run Python work on Arrow batches inside Spark tasks.
"""

import sys

from pyspark import cloudpickle

# Ship this package's code with its Python steps, so workers need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
