"""Reading the raw tables.

Every table is one Parquet dataset ``<root>/<name>.parquet``. Zone-less
timestamps are read as ``TIMESTAMP_NTZ`` and conformed to ``TIMESTAMP`` in a
UTC session, so all time arithmetic is plain UTC.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from carelake.session import use_utc

# Columns whose equal values mark exact copies of a row (the tables' copy keys).
COPY_KEYS = {
    "hospitals": ["hospital_id"],
    "patients": ["patient_id", "updated_at"],
    "admissions": ["admission_id"],
    "diagnoses": ["diagnosis_id"],
    "lab_results": ["result_id"],
    "appointments": ["appointment_id"],
    "billing": ["invoice_id"],
    "insurance_claims": ["claim_id"],
    "emergency_visits": ["visit_id"],
    "bed_utilization": ["bed_id"],
    "clinical_notes": ["note_id"],
    "vitals_feed": ["msg_partition", "msg_offset"],
}

TABLES = list(COPY_KEYS)


def table_path(root: str, name: str) -> str:
    root = root.rstrip("/")
    for candidate in (f"{root}/{name}.parquet", f"{root}/{name}"):
        if candidate.startswith(("s3", "gs", "hdfs", "abfs")) or os.path.exists(candidate):
            return candidate
    return f"{root}/{name}.parquet"


def conform(df: DataFrame) -> DataFrame:
    """Cast zone-less timestamps to session (UTC) timestamps; leave everything else as stored."""
    cols = [
        F.col(f.name).cast("timestamp").alias(f.name) if isinstance(f.dataType, TimestampNTZType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table; filters and projections applied later reach the Parquet reader."""
    use_utc(spark)
    return conform(spark.read.parquet(table_path(root, name)))


def once(df: DataFrame, table: str, *cols: str) -> DataFrame:
    """Rows of ``table`` with exact copies counted once, projected to ``cols``.

    Copies share their copy key, so ``distinct`` over the key plus the wanted
    columns equals a full-row distinct followed by the projection, while reading
    only those columns. It plans as a hash aggregate with map-side partials.
    """
    key = COPY_KEYS[table]
    wanted = list(dict.fromkeys(key + list(cols))) if cols else df.columns
    return df.select(*wanted).distinct()


class Tables:
    """Lazy accessor: ``Tables(spark, root).admissions`` scans ``admissions``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
