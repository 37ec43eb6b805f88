"""Scalar expression helpers.

These helpers take and return Spark SQL expression strings, so they compose freely and a whole
formula is sent to the JVM in one call. ``expressions.aliased_columns`` converts them to columns.
"""

from pyspark import cloudpickle

from shopgrade.functions import kernels

# Pickle the kernels by value, so executors need NumPy and pandas but not this package.
cloudpickle.register_pickle_by_value(kernels)
