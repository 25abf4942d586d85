"""Spark jobs over network scan results: import, clean, label, report and explore."""

import sys

from pyspark import cloudpickle

from scanlens.inventory import Inventory
from scanlens.session import build_session
from scanlens.sources.estate import Estate

__all__ = ["Estate", "Inventory", "build_session"]

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
