"""Candidate retrieval for lodging search on Spark: prepare logs, train a two-tower model, retrieve and evaluate."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
