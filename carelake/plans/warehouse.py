"""Loads raw extracts into typed warehouse tables with the columns derived from their rows, and reports control totals."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.common import (
    DEFAULT_AS_OF, completed_years, date_lit, elapsed_days, elapsed_micros, elapsed_minutes_trunc, rdiv,
)
from carelake.session import input_dir
from carelake.sources.extracts import load_extract


def derived_columns(as_of=DEFAULT_AS_OF) -> dict[str, dict[str, Column]]:
    """The derived columns of each table, by name. Negative values stay; a missing input gives null."""
    days_to = lambda c: F.datediff(date_lit(as_of), F.col(c))
    decided = F.col("claim_status").isin("Approved", "Denied", "Paid", "Partially Approved")
    recommend = F.col("likelihood_recommend")
    return {
        "patients": {"age": completed_years("dob", as_of)},
        "admissions": {"length_of_stay": elapsed_days("admit_date", "discharge_date")},
        "emergency_visits": {"total_ed_minutes": elapsed_minutes_trunc("arrival_datetime", "discharge_datetime")},
        "insurance_claims": {"processing_days": F.when(decided, days_to("submission_date"))},
        "billing": {"days_outstanding": F.when(~F.col("payment_status").isin("Paid", "Written Off"), days_to("billing_date"))},
        "patient_feedback": {"nps_category": F.when(recommend >= 9, "Promoter").when(recommend >= 7, "Passive").when(
            recommend.isNotNull(), "Detractor")},
        "bed_utilization": {
            "hours_occupied": rdiv(elapsed_micros("occupancy_start", "occupancy_end"), F.lit(3_600_000_000), 2),
            "cleaning_minutes": elapsed_minutes_trunc("cleaning_start", "cleaning_end")},
    }


def control_totals(table: str, rows: DataFrame, columns) -> DataFrame:
    """``table_name, column_name, rows_loaded, filled, total`` for each of ``columns``, from one pass over ``rows``."""
    total = lambda c: F.lit(None) if rows.schema[c].dataType.typeName() == "string" else F.sum(F.col(c).cast("double"))
    sums = rows.agg(F.count("*").alias("n"), *[F.struct(F.count(c).alias("filled"), total(c).cast("double").alias("total")).alias(c)
                                                for c in columns])
    lines = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), F.col("n").alias("rows_loaded"),
                               F.col(c)["filled"].alias("filled"), F.col(c)["total"].alias("total")) for c in columns])
    return sums.select(F.inline(lines))


def load_warehouse(spark: SparkSession, root: str, target: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Writes each typed table with its derived columns to ``<target>/<table>`` and returns the control totals.

    The totals are taken from the written tables, so they say what was loaded, not what was delivered.
    """
    reports = []
    for table, columns in derived_columns(as_of).items():
        load_extract(spark, root, table).withColumns(columns).write.parquet(f"{target}/{table}")
        reports.append(control_totals(table, spark.read.parquet(f"{target}/{table}"), columns))
    return reduce(DataFrame.unionByName, reports)


def run_typed_warehouse_load(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Loads the extracts in ``root`` into a new folder named after the time; earlier loads stay."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return load_warehouse(spark, root, f"{input_dir(spark, 'warehouse', root)}/{stamp}", as_of)


TYPED_WAREHOUSE_LOAD_SQL = """
WITH p AS (SELECT DISTINCT * FROM patients), a AS (SELECT DISTINCT * FROM admissions), e AS (SELECT DISTINCT * FROM emergency_visits),
c AS (SELECT DISTINCT * FROM insurance_claims), b AS (SELECT DISTINCT * FROM billing), f AS (SELECT DISTINCT * FROM patient_feedback),
u AS (SELECT DISTINCT * FROM bed_utilization),
v(table_name, column_name, value) AS (
  SELECT 'patients', 'age', CAST(date_diff('year', d, DATE '2024-12-31') - (strftime(d, '%m%d') > '1231')::INT AS DOUBLE)
  FROM (SELECT CASE WHEN regexp_full_match(dob, '\\d{4}-\\d{2}-\\d{2}') THEN TRY_CAST(dob AS DATE) END AS d FROM p)
  UNION ALL SELECT 'admissions', 'length_of_stay', floor((epoch_us(discharge_date) - epoch_us(admit_date)) / 86400000000) FROM a
  UNION ALL SELECT 'emergency_visits', 'total_ed_minutes', trunc((epoch_us(discharge_datetime) - epoch_us(arrival_datetime)) / 60000000) FROM e
  UNION ALL SELECT 'insurance_claims', 'processing_days', CASE WHEN claim_status IN ('Approved', 'Denied', 'Paid', 'Partially Approved')
    THEN DATE '2024-12-31' - submission_date END FROM c
  UNION ALL SELECT 'billing', 'days_outstanding', CASE WHEN payment_status NOT IN ('Paid', 'Written Off') THEN DATE '2024-12-31' - billing_date END FROM b
  UNION ALL SELECT 'patient_feedback', 'nps_category', likelihood_recommend FROM f
  UNION ALL SELECT 'bed_utilization', 'hours_occupied', round((epoch_us(occupancy_end) - epoch_us(occupancy_start))::DECIMAL(30, 6) / 3600000000, 2) FROM u
  UNION ALL SELECT 'bed_utilization', 'cleaning_minutes', trunc((epoch_us(cleaning_end) - epoch_us(cleaning_start)) / 60000000) FROM u)
SELECT table_name, column_name, COUNT(*) AS rows_loaded, COUNT(value) AS filled,
       SUM(value) FILTER (WHERE column_name <> 'nps_category') AS total
FROM v GROUP BY ALL
"""
