"""Prepare text corpora for training language models: score, deduplicate, mix and shard them.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. They select only the
columns they need, so extra columns never cause name collisions. Null text is treated as empty.
Memory per task is limited to a bounded slice of the corpus plus the task's longest document.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
