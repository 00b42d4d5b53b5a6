"""Corpus preparation for language model training: filter, deduplicate, mix, pack and store.

Documents are rows with ``doc_id`` and ``text``. Spark handles partitioning and shuffling; operators
that need arithmetic unavailable in SQL run NumPy over size-bounded Arrow batches.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
