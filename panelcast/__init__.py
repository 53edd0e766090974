"""Weekly demand forecasting for many store and department series, on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the helpers used inside tasks by value, so the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
