"""Loads, models, tests and analyses online video and channel metadata on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle task code by value so it ships with the job and executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
