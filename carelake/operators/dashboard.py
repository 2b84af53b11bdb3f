"""What the hospital dashboard asks of the tables: rows in scope, records that mention a term, views for SQL users."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from carelake.operators import cleaning, revenue, views
from carelake.sources.tables import Tables
from carelake.streaming import vitals

# The date by which each table is limited; None: by hospital only.
SCOPE_DATES = {
    "admissions": "admit_date",
    "billing": "service_date",
    "insurance_claims": "submission_date",
    "emergency_visits": "arrival_datetime",
    "patient_feedback": "survey_date",
    "bed_utilization": None,
    "clinical_notes": None,
}

SEARCHED = ["patients", "admissions", "diagnoses", "lab_results", "appointments", "billing", "insurance_claims",
            "emergency_visits", "bed_utilization", "clinical_notes", "patient_feedback", "imaging_records"]

REPORTING_VIEWS = {
    "vw_patient_360": views.run_patient_360,
    "vw_daily_operations": views.run_daily_operations,
    "vw_revenue_cycle_kpis": revenue.run_revenue_cycle_kpis,
    "vw_icu_active_alerts": vitals.run_icu_active_alerts,
    "vw_hospital_scorecard": views.run_hospital_scorecard,
    "vw_critical_lab_alerts": cleaning.run_critical_lab_alerts,
}


def in_scope(date: str | None, start: str | None, end: str | None, hospital: str | None) -> F.Column:
    """Whether a row's ``date`` lies from ``start`` to the whole day ``end`` and it belongs to ``hospital``.

    A limit of None is not set; a null value fails a limit that is set.
    """
    limits = [F.lit(True)]
    if date and start:
        limits.append(F.col(date) >= F.lit(dt.date.fromisoformat(start)))
    if date and end:
        limits.append(F.col(date) < F.lit(dt.date.fromisoformat(end) + dt.timedelta(days=1)))
    if hospital is not None:
        limits.append(F.col("hospital_id") == hospital)
    return F.coalesce(reduce(F.Column.__and__, limits), F.lit(False))


def scoped(tables: Tables, start: str | None = None, end: str | None = None,
           hospital: str | None = None) -> dict[str, DataFrame]:
    """Every dashboard table with only its rows in scope, unchanged."""
    return {name: tables.get(name).where(in_scope(date, start, end, hospital)) for name, date in SCOPE_DATES.items()}


def hospitals_found(tables: Tables) -> DataFrame:
    """``hospital_id`` of every hospital that any dashboard table mentions."""
    each = [tables.get(name).select("hospital_id").distinct() for name in SCOPE_DATES]
    return reduce(DataFrame.union, each).where("hospital_id is not null").distinct()


def scope_report(tables: Tables, start: str | None, end: str | None, hospital: str | None) -> DataFrame:
    """The dates that each table offers, its number of rows, and how many of them are in scope."""
    rows = []
    for name, date in SCOPE_DATES.items():
        day = F.col(date).cast("date") if date else F.lit(None).cast("date")
        rows.append(tables.get(name).agg(
            F.min(day).alias("first_date"), F.max(day).alias("last_date"), F.count("*").alias("rows_total"),
            F.count_if(in_scope(date, start, end, hospital)).alias("rows_in_scope")).select(
            F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.union, rows)


def search(df: DataFrame, term: str) -> DataFrame:
    """``record_id, matched_columns`` of the records that contain ``term`` in any column, whatever its case.

    The first column is the record's id. Numbers, dates and booleans count as written; nested values take no part.
    """
    nested = (ArrayType, MapType, StructType)
    names = sorted(f.name for f in df.schema if not isinstance(f.dataType, nested))
    hit = {c: F.coalesce(F.lower(F.col(c).cast("string")).contains(F.lower(F.lit(term))), F.lit(False)) for c in names}
    rows = df.select(F.col(df.columns[0]).cast("string").alias("record_id"),
                     *(hit[c].alias(f"hit{i}") for i, c in enumerate(names)))
    found = rows.where(F.greatest(F.lit(False), *(f"hit{i}" for i in range(len(names))))).groupBy("record_id").agg(
        *(F.bool_or(f"hit{i}").alias(f"hit{i}") for i in range(len(names))))
    matched = F.array(*(F.when(F.col(f"hit{i}"), F.lit(c)) for i, c in enumerate(names)))
    return found.select("record_id", F.array_compact(matched).alias("matched_columns"))


def search_tables(tables: Tables, term: str, names: list[str] = SEARCHED) -> DataFrame:
    return reduce(DataFrame.union, [
        search(tables.get(name), term).select(F.lit(name).alias("table_name"), "*") for name in names])


def publish_views(spark: SparkSession, root: str) -> DataFrame:
    """Registers the reporting views for SQL in this session, replacing earlier ones, and counts their rows."""
    counts = []
    for name, query in REPORTING_VIEWS.items():
        query(spark, root).createOrReplaceTempView(name)
        counts.append(spark.table(name).agg(F.count("*").alias("row_count")).select(F.lit(name).alias("view_name"), "*"))
    return reduce(DataFrame.union, counts)


def run_dashboard_scope(spark: SparkSession, root: str, start: str | None = "2024-01-01", end: str | None = "2024-12-31",
                        hospital: str | None = "H007") -> DataFrame:
    return scope_report(Tables(spark, root), start, end, hospital)


def run_search_records(spark: SparkSession, root: str, term: str = "sepsis") -> DataFrame:
    return search_tables(Tables(spark, root), term)
