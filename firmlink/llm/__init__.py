"""Prepare text corpora for training language models: extract, filter, deduplicate, pseudonymize and tokenize."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that its batch functions can run on executors that do not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
