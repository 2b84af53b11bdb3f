"""The nightly load: check the raw tables, gate on quality, clean, and replace the processed zone."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.common import DEFAULT_AS_OF, ts_lit
from carelake.operators import cleaning, quality
from carelake.session import work_dir
from carelake.sources.tables import Tables

LOAD_TABLES = ["hospitals", "patients", "admissions", "diagnoses", "lab_results", "appointments", "billing",
               "insurance_claims", "emergency_visits", "bed_utilization", "clinical_notes"]


def _processed(frames: dict, as_of) -> dict:
    """Each table as the processed zone stores it. The run's logical time stamps the rows, so reruns match."""
    stamp = ts_lit(as_of)
    out = dict(frames)
    out["patients"] = cleaning.clean_patients(frames["patients"], as_of).withColumn("etl_processed_at", stamp)
    out["admissions"] = cleaning.clean_admissions(frames["admissions"]).withColumn("etl_processed_at", stamp)
    out["lab_results"] = cleaning.clean_labs(frames["lab_results"]).withColumn("etl_processed_at", stamp)
    return out


def nightly_load(frames: dict, processed_root: str, as_of=DEFAULT_AS_OF, required=quality.REQUIRED_TABLES,
                 suite_frames: dict | None = None) -> DataFrame:
    """Run the suites and the gate first; only if the gate passes, overwrite every processed table.

    Returns (table_name, rows_read, rows_written, status) per table. A blocked
    run writes nothing. The patient load report is kept with the run.
    """
    spark = next(iter(frames.values())).sparkSession
    suites = suite_frames or {t: frames[t] for t in quality.SUITE_TABLES if t in frames}
    results = quality.run_suites(suites, as_of).cache()
    summary = quality.quality_summary(results)
    gate = quality.quality_gate(summary, required)
    passed = bool(gate.agg(F.bool_and("gate_passed")).first()[0])
    counts = {t: frames[t].count() for t in LOAD_TABLES if t in frames}
    written = {}
    if passed:
        processed = _processed(frames, as_of)
        for t in counts:
            processed[t].write.mode("overwrite").parquet(f"{processed_root.rstrip('/')}/{t}")
            written[t] = spark.read.parquet(f"{processed_root.rstrip('/')}/{t}").count()
        cleaning.patient_load_report(processed["patients"]).write.mode("overwrite").parquet(
            f"{processed_root.rstrip('/')}/_patient_load_report")
    quality.save_quality_report(results, summary, f"{processed_root.rstrip('/')}/_quality")
    results.unpersist()
    rows = [(t, int(n), int(written.get(t, 0)), "LOADED" if passed else "BLOCKED") for t, n in counts.items()]
    return spark.createDataFrame(rows, "table_name string, rows_read bigint, rows_written bigint, status string")


def run_nightly_batch_load(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    frames = {n: t.get(n) for n in LOAD_TABLES}
    suite = dict(frames)
    suite["vitals_feed"] = t.vitals_feed
    target = work_dir(spark, "processed/" + hashlib.sha1(os.path.abspath(root).encode()).hexdigest()[:12])
    return nightly_load(frames, target, suite_frames={k: suite[k] for k in quality.SUITE_TABLES})
