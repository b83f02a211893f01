"""Text preprocessing for model training: cleaning, deduplication, filtering, sharding and packing.

A document DataFrame has an integer ``doc_id`` column and a ``text`` column. Operators pass other columns
through unchanged, except that an output column replaces an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
