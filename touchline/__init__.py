"""Football scouting on Spark: from raw statistics and stored market pages to ranked replacements."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package's code by value, so executors need NumPy and Arrow but not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
