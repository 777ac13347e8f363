"""Text preprocessing for language model training: filtering, deduplication, tokenisation and packing.

Spark partitions and shuffles the data, and each task processes its partition in batches with NumPy and Arrow.
All operators pass extra columns through, except that an output column overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
