"""Activity-log and churn analytics on Apache Spark.

``sources`` reads and writes tables, ``functions`` provides column expressions, ``operators`` and
``models`` transform DataFrames, ``plans`` and ``streaming`` compose them into jobs that write
their output, and ``queries`` runs each analysis on a directory of Parquet tables.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the NumPy kernels by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
