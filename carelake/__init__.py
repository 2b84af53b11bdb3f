"""carelake: clinical and hospital-operations analytics on Spark DataFrames.

Operators are plain functions from DataFrames to DataFrames. Each module also
exposes ``run_*`` functions that take ``(spark, root)`` -- a folder holding one
Parquet dataset per table -- load what the operator reads and return its result.
"""

__version__ = "0.1.0"
