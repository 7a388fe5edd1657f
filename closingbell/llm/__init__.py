"""Training-data preparation: deduplication, filtering, tokenising and sharding of text corpora."""

import sys

from pyspark import cloudpickle

# The jobs run in Python workers; ship this package's code with their tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
