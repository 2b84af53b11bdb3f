"""Partitioned archive of large fact tables by month, quarter or year of their event time."""

from __future__ import annotations

import hashlib
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.session import work_dir
from carelake.sources.tables import Tables

ARCHIVE_DEFAULTS = {"admissions": "admit_date", "lab_results": "collection_datetime", "vitals_feed": "msg_timestamp"}


def with_period(df: DataFrame, time_col: str, grain: str = "month") -> DataFrame:
    if grain not in ("month", "quarter", "year"):
        raise ValueError(f"unknown grain {grain!r}")
    return df.withColumn("period", F.to_date(F.date_trunc(grain, F.col(time_col))))


def write_partitioned(df: DataFrame, time_col: str, path: str, grain: str = "month") -> DataFrame:
    """Write every row once into the partition of its period, replacing only the periods present.

    Dynamic partition overwrite leaves other periods' files in place, so a
    rerun with the same input rewrites the same partitions with the same rows.
    Returns rows written per period.
    """
    out = with_period(df, time_col, grain)
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("period").parquet(path)
    return out.groupBy("period").agg(F.count(F.lit(1)).alias("rows_written"))


def run_archive_partitioned(spark: SparkSession, root: str, table: str | None = None, grain: str = "month") -> DataFrame:
    """Archive one table, or all of ``ARCHIVE_DEFAULTS`` by their own time columns; returns rows written per period."""
    base = work_dir(spark, f"archive/{hashlib.sha1(os.path.abspath(root).encode()).hexdigest()[:12]}")
    written = [write_partitioned(Tables(spark, root).get(t), ARCHIVE_DEFAULTS[t], f"{base}/{t}", grain)
               for t in ([table] if table else ARCHIVE_DEFAULTS)]
    return reduce(DataFrame.unionByName, written).groupBy("period").agg(F.sum("rows_written").alias("rows_written"))
