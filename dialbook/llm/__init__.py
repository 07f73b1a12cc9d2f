"""Prepare text corpora for language model training: extract, filter, deduplicate and pack."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
