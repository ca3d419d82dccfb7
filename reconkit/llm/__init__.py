"""Prepare text corpora for training language models: filter, deduplicate, mix, shard, tokenise.

Each operator is a module of DataFrame transformations, and ``queries`` applies them to a directory
of tables. Most trigger Spark jobs eagerly, to fit a model or materialise an intermediate result in
shared scratch storage. No other part of the library imports them.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
