"""Preparing web and text corpora for training language models, as Spark jobs."""

import sys

from pyspark import cloudpickle

# Executors run these jobs' functions without importing this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
