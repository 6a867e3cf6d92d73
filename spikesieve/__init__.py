"""Statistical process control for test-floor measurement logs, on Apache Spark."""

import sys

from pyspark import cloudpickle

from spikesieve.rules import CostModel, FlagRules

__all__ = ["CostModel", "FlagRules"]

# Pickle the few functions that run in Python workers by value, so executors do not need
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
