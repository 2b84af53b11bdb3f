"""Streaming jobs on a small made-up feed: restarts neither lose nor repeat messages; windows equal the batch."""

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from carelake.streaming import vitals


def _feed(spark, n=40):
    base = dt.datetime(2024, 12, 1, 10, 0, 0)
    rows = []
    for i in range(n):  # made-up readings of two beds, one per 30 s, a few critical
        body = {"patient_id": f"P{i % 2}", "hospital_id": "H1", "bed_id": f"B{i % 2}",
                "timestamp": (base + dt.timedelta(seconds=30 * i)).strftime("%Y-%m-%dT%H:%M:%S.000Z"),
                "heart_rate": 160 if i % 10 == 0 else 80, "spo2": 97.0, "alarm_triggered": i % 10 == 0}
        rows.append((i % 3, i, base + dt.timedelta(seconds=30 * i), f"P{i % 2}", json.dumps(body)))
    return spark.createDataFrame(rows, vitals.FEED_SCHEMA)


def test_ingest_restart_is_exactly_once(spark):
    src, out, ckpt = (tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="out-"), tempfile.mkdtemp(prefix="ckpt-"))
    _feed(spark).write.mode("overwrite").parquet(src + "/batch1")
    for _ in range(2):
        vitals.start_ingest(vitals.vitals_source(spark, src + "/batch1"), out, ckpt, once=True).awaitTermination()
    got = spark.read.parquet(out)
    assert got.count() == 40 and got.select("msg_partition", "msg_offset").distinct().count() == 40


def test_alert_sink_stores_then_notifies_once_per_batch(spark):
    src, out, ckpt = (tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="alerts-"), tempfile.mkdtemp(prefix="ckpt-"))
    _feed(spark).write.mode("overwrite").parquet(src)
    calls = []
    vitals.start_alerts(vitals.vitals_source(spark, src), out, ckpt, notify=lambda b, n: calls.append((b, n)),
                        once=True).awaitTermination()
    stored = spark.read.parquet(out)
    assert stored.where(F.col("alert_type") == "CRITICAL_TACHYCARDIA").count() == 4
    assert sum(n for _, n in calls) == 4 and len({b for b, _ in calls}) == len(calls)


def test_window_stream_matches_batch(spark):
    src, out, ckpt = (tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="win-"), tempfile.mkdtemp(prefix="ckpt-"))
    feed = _feed(spark)
    feed.coalesce(1).write.mode("overwrite").parquet(src)  # one file, one trigger: no reading arrives late
    vitals.start_windows(vitals.vitals_source(spark, src), out, ckpt, once=True).awaitTermination()
    batch = vitals.vitals_windows(vitals.readings(feed))
    emitted = spark.read.parquet(out).select(*batch.columns)
    closed = batch.join(emitted.select("window_start", "patient_id"), ["window_start", "patient_id"], "left_semi").select(
        *batch.columns)
    assert emitted.exceptAll(closed).count() == 0 and closed.exceptAll(emitted).count() == 0


def test_alert_run_takes_landed_files_together(spark, tmp_path):
    """Small files of one landing are one micro-batch, not one after the other."""
    _feed(spark).repartition(4).write.parquet(str(tmp_path / "vitals_feed.parquet"))
    vitals.run_vitals_stream_alerts(spark, str(tmp_path))
    stored, _ = vitals._job_dirs(spark, str(tmp_path), "vitals_alerts")
    assert spark.read.parquet(stored).select("batch_id").distinct().count() == 1
    assert spark.read.parquet(stored).where(F.col("alert_type") == "CRITICAL_TACHYCARDIA").count() == 4


def test_window_run_counts_overlapping_files_whole(spark, tmp_path):
    """Landed files that cover the same time: no reading is late, so every window equals the batch."""
    _feed(spark).repartition(4).write.parquet(str(tmp_path / "vitals_feed.parquet"))
    got = vitals.run_vitals_stream_windows(spark, str(tmp_path))
    batch = vitals.vitals_windows(vitals.readings(_feed(spark))).select(*got.columns)
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0


def test_ingest_shares_one_file_among_tasks(spark, tmp_path):
    """The messages of a single landed file are written by several tasks, each hospital in one file."""
    feed = _feed(spark).withColumn("msg_value", F.regexp_replace(
        "msg_value", '"H1"', F.concat(F.lit('"H'), F.col("msg_offset") % 20, F.lit('"'))))
    feed.coalesce(1).write.parquet(str(tmp_path / "feed"))
    vitals.start_ingest(vitals.vitals_source(spark, str(tmp_path / "feed")), str(tmp_path / "out"), str(tmp_path / "seen"),
                        once=True).awaitTermination()
    files = [f.rsplit("/", 1)[1] for f in spark.read.parquet(str(tmp_path / "out")).inputFiles()]
    assert len(files) == 20 and len({f.split("-")[1] for f in files}) > 1
