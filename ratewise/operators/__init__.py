"""Relational building blocks: ranking, sampling, matrices, metrics, sketches."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to Python workers whole, so workers need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
