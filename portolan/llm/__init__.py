"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator that takes and returns DataFrames; `queries`
applies them to the `documents`, `conversations` and `embeddings` tables.
Functions that run inside tasks travel to the executors by value, so a cluster
needs the third-party libraries installed but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
