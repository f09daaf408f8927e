"""Operators that prepare text corpora for language model training.

Each operator takes and returns DataFrames. Documents have an integer ``doc_id`` and a ``text``.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy code by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
