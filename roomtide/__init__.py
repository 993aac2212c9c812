"""Roomtide: Spark jobs that load, clean and report on sensor readings and document feeds."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle by value so the few Python helpers that run inside tasks are serialized with them, and
# executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
