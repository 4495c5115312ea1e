"""Text preprocessing for language-model training: filter, deduplicate, decontaminate, mix and encode."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors only need its dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
