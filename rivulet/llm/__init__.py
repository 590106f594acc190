"""Jobs that prepare text corpora and embeddings for training language models."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors by value, so the executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
