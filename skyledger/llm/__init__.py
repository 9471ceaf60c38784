"""Operators that prepare a text corpus for training language models.

Each module implements one DataFrame operator; ``queries`` applies them to a directory of tables. Operators select
only the columns they need, so extra input columns never collide with internal ones. Empty input produces an empty
result with the same output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
