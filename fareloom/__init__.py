"""Airfare analytics on Spark: from raw price responses to a star schema and deal verdicts."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the few executor-side Python helpers by value, so the package does not need to be
# installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
