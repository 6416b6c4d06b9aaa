"""Operators that prepare text corpora and embeddings for model training.

Their task functions travel to the executors with the job, so a cluster needs
only the third-party libraries installed, not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
