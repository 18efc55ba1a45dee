"""Prepare text corpora for language model training: filtering, deduplication, mixing and tokenization.

Operators take and return DataFrames. Documents have an integer ``doc_id`` and a ``text``; embeddings have an
integer ``vec_id`` and an array ``embedding``. Additional columns never affect results, regardless of their names.
Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
