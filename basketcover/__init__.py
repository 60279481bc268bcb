"""Product popularity and k-center clustering with outliers, on PySpark DataFrames."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
