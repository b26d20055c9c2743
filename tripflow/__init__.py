"""tripflow: cleaning, auditing and reporting of metered cab trip records on Spark.

Every transformation is a function from DataFrames to DataFrames built on Spark's own
operators, so Catalyst can push filters into the Parquet scan, prune columns and plan
partial aggregation.  Jobs that read a data folder take ``(spark, data_dir)`` and return
a DataFrame; they never collect trip rows to the Python process.
"""

__version__ = "0.3.0"
