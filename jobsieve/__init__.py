"""Job-posting analytics on Spark: from crawled job board pages to a scored shortlist."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
