"""Prepare a text corpus for language model training: filter, deduplicate, mix, shard and encode it.

Operators take and return DataFrames. ``documents`` always means rows with an integer ``doc_id`` and a ``text``.
Operators that return documents preserve all other columns, overwriting one only when they add a
column with the same name. Nothing outside this subpackage depends on it.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
