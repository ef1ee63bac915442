"""tickweave: market and reference data analytics on Spark.

Every operator takes DataFrames and returns a DataFrame built from Spark SQL
expressions, joins, aggregates and windows, so Catalyst plans it and Spark
partitions, shuffles and spills it.  Jobs in :mod:`tickweave.plans` read the
landing tables from a folder and compose the operators; streaming jobs live in
:mod:`tickweave.streaming`.
"""

__version__ = "0.1.0"
