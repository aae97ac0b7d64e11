"""Find host names that imitate protected brands in Certificate Transparency logs, on Spark."""

import sys

from pyspark import cloudpickle

from mimicwatch.operators.watchlist import Watchlist
from mimicwatch.settings import Polling, Rules

# Pickle the few functions that run in Python workers by value,
# so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["Polling", "Rules", "Watchlist"]
