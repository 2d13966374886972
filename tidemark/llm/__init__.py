"""Preparing training text: extraction, filtering, deduplication, tokens, packing and scoring.

Functions that run in Spark's Python workers are sent there by value, so the executors need
this package's dependencies but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
