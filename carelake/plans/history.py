"""Type-2 history of patient attributes from the patient change feed."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carelake.session import finished, input_dir
from carelake.sources.tables import Tables

TRACKED = ["address_state", "address_city", "insurance_plan_type", "marital_status", "last_name"]
HISTORY_COLUMNS = ["patient_id", *TRACKED, "scd_version", "scd_valid_from", "scd_valid_to", "scd_is_current"]


def scd2(feed: DataFrame, tracked=TRACKED, history: DataFrame | None = None) -> DataFrame:
    """One row per version: a row opens a version when a tracked value differs from the current one.

    Null differs from '' and from any value (struct comparison is null-safe).
    Merging a feed into an existing history re-derives the versions over the
    history's opening rows plus the feed, so a repeated load changes nothing
    and a late row lands in its place in time.
    """
    rows = feed.where(F.col("patient_id").isNotNull() & F.col("updated_at").isNotNull()).select(
        "patient_id", "updated_at", *tracked)
    if history is not None:
        rows = rows.unionByName(history.select("patient_id", F.col("scd_valid_from").alias("updated_at"), *tracked))
    rows = rows.distinct()
    w = Window.partitionBy("patient_id").orderBy("updated_at")
    values = F.struct(*tracked)
    opens = rows.select("*", F.lag(values).over(w).alias("_prev")).where(
        F.col("_prev").isNull() | ~values.eqNullSafe(F.col("_prev")))
    v = opens.select("patient_id", *tracked, F.col("updated_at").alias("scd_valid_from"),
                     F.row_number().over(w).cast("int").alias("scd_version"),
                     F.lead("updated_at").over(w).alias("scd_valid_to"))
    cols = ["patient_id", *tracked, "scd_version", "scd_valid_from", "scd_valid_to"]
    return v.select(*cols, F.col("scd_valid_to").isNull().alias("scd_is_current"))


def run_patient_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Merge the feed into the latest finished snapshot of the history, store the result as the next one and return it."""
    base = input_dir(spark, "patient_history", root)
    loads = finished(spark, base)
    history = spark.read.parquet(f"{base}/{loads[-1]}") if loads else None
    number = int(loads[-1][1:].split("-")[0]) + 1 if loads else 1
    target = f"{base}/v{number:08d}-{uuid.uuid4().hex[:8]}"
    scd2(Tables(spark, root).patients, history=history).write.parquet(target)
    return spark.read.parquet(target)
