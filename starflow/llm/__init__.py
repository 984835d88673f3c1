"""Operators that prepare a text corpus for language model training. See this package's README.md.

Operators that add columns overwrite input columns of the same name and preserve all others.
Invalid UTF-8 bytes are decoded as U+FFFD.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
