"""Text corpus and embedding preparation for language model training.

The operators take documents as ``(doc_id, text)`` with an integer ID. Spark handles partitioning,
shuffles and joins; within a task, NumPy and Arrow process a few megabytes of text at a time.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
