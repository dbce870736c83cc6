"""Quality control and hourly products for weather-station time series, on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Pickle task code by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
