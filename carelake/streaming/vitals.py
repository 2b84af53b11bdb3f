"""Vitals feed: the same DataFrame functions serve the batch tables and the three streaming jobs.

* ``parse_vitals`` turns broker messages into typed readings (declared JSON schema).
* ``enrich_vitals`` adds pulse pressure, shock index and the stream's critical flag.
* ``vital_alerts`` evaluates every alert rule in one pass (``filter`` over an array of rule structs).
* ``vitals_windows`` is the 5-minute / 1-minute sliding-window aggregate.

``start_ingest``, ``start_alerts`` and ``start_windows`` run them as Structured
Streaming queries with checkpoints, so a restart resumes where it stopped.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

from carelake.functions.common import MICROS_PER_MINUTE, ts_lit
from carelake.session import exists, use_utc, work_dir
from carelake.sources.tables import Tables, table_path

FEED_SCHEMA = StructType([
    StructField("msg_partition", IntegerType()),
    StructField("msg_offset", LongType()),
    StructField("msg_timestamp", TimestampType()),
    StructField("msg_key", StringType()),
    StructField("msg_value", StringType()),
])

# The bedside monitor's message body.
VITALS_SCHEMA = StructType([
    StructField("patient_id", StringType()),
    StructField("hospital_id", StringType()),
    StructField("bed_id", StringType()),
    StructField("timestamp", StringType()),
    StructField("heart_rate", IntegerType()),
    StructField("blood_pressure_sys", IntegerType()),
    StructField("blood_pressure_dia", IntegerType()),
    StructField("mean_arterial_pressure", IntegerType()),
    StructField("spo2", DoubleType()),
    StructField("respiration_rate", IntegerType()),
    StructField("temperature", DoubleType()),
    StructField("on_ventilator", BooleanType()),
    StructField("fio2", DoubleType()),
    StructField("alarm_triggered", BooleanType()),
    StructField("alarm_type", StringType()),
    StructField("device_id", StringType()),
])

# As parsed: text fields keep their JSON type until it is known to be text.
_RAW_SCHEMA = StructType([StructField(f.name, VariantType() if f.dataType == StringType() else f.dataType)
                          for f in VITALS_SCHEMA])

ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"

INGEST_COLUMNS = [
    "msg_partition", "msg_offset", "kafka_timestamp", "patient_id", "hospital_id", "bed_id", "timestamp",
    "event_timestamp", "heart_rate", "blood_pressure_sys", "blood_pressure_dia", "mean_arterial_pressure", "spo2",
    "respiration_rate", "temperature", "on_ventilator", "fio2", "alarm_triggered", "alarm_type", "device_id",
    "pulse_pressure", "shock_index", "is_critical_vitals", "ingestion_timestamp",
]


def parse_vitals(raw: DataFrame) -> DataFrame:
    """Broker rows to typed readings; a body that is not a JSON object gives nulls in every field.

    Fields that are absent, null or of the wrong JSON type are null on their
    own (JSON partial results), the others keep their values.
    """
    raw.sparkSession.conf.set("spark.sql.json.enablePartialResults", "true")
    body = F.from_json(F.col("msg_value"), _RAW_SCHEMA, {"mode": "PERMISSIVE"})

    def field(f: StructField):
        value = F.col(f"v.{f.name}")
        if f.dataType == StringType():
            value = F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
        return value.alias(f.name)

    ts = F.col("timestamp")
    event = F.when(ts.rlike(ISO_INSTANT), ts.try_cast("timestamp"))
    return raw.select(
        "msg_partition", "msg_offset", F.col("msg_timestamp").alias("kafka_timestamp"), "msg_key", "msg_value",
        body.alias("v"),
    ).select("msg_partition", "msg_offset", "kafka_timestamp", "msg_key", "msg_value", *map(field, VITALS_SCHEMA)).select(
        "*", event.alias("event_timestamp"))


def enrich_vitals(df: DataFrame) -> DataFrame:
    """Pulse pressure, shock index (divisor 1 unless systolic > 0) and the stream's critical flag."""
    hr, sys_, dia = F.col("heart_rate"), F.col("blood_pressure_sys"), F.col("blood_pressure_dia")
    crit = ((hr < 40) | (hr > 150) | (F.col("spo2") < 88) | (F.col("mean_arterial_pressure") < 65)
            | (F.col("temperature") > 40) | (F.col("temperature") < 35))
    return df.select(
        "*", (sys_ - dia).alias("pulse_pressure"),
        (hr.cast("double") / F.when(sys_ > 0, sys_).otherwise(F.lit(1)).cast("double")).alias("shock_index"),
        crit.alias("is_critical_vitals"), F.current_timestamp().alias("ingestion_timestamp"),
    )


def bedside_critical(df: DataFrame) -> DataFrame:
    """The monitor's own critical-vitals flag (three-valued: null when undecidable)."""
    hr, sp, sb, tp = F.col("heart_rate"), F.col("spo2"), F.col("blood_pressure_sys"), F.col("temperature")
    flag = (hr < 40) | (hr > 150) | (sp < 88) | (sb < 70) | (sb > 200) | (tp < 35) | (tp > 40.5)
    return df.withColumn("critical_vitals_flag", flag)


def readings(feed: DataFrame) -> DataFrame:
    return enrich_vitals(parse_vitals(feed))


def bedside_critical_flags(feed: DataFrame) -> DataFrame:
    return bedside_critical(parse_vitals(feed)).select("msg_partition", "msg_offset", "patient_id", "event_timestamp",
                                                         "critical_vitals_flag")


# Alert rules: (alert_type, field, op, threshold, severity).
ALERT_RULES = [
    ("CRITICAL_TACHYCARDIA", "heart_rate", ">", 150.0, "CRITICAL"),
    ("CRITICAL_BRADYCARDIA", "heart_rate", "<", 40.0, "CRITICAL"),
    ("HYPOXIA_CRITICAL", "spo2", "<", 88.0, "CRITICAL"),
    ("HYPOXIA_WARNING", "spo2", "<", 92.0, "WARNING"),
    ("HYPOTENSION_CRITICAL", "mean_arterial_pressure", "<", 65.0, "CRITICAL"),
    ("HYPERTENSION_CRITICAL", "blood_pressure_sys", ">", 200.0, "CRITICAL"),
    ("FEVER_HIGH", "temperature", ">", 39.5, "WARNING"),
    ("HYPOTHERMIA", "temperature", "<", 35.0, "CRITICAL"),
    ("TACHYPNEA", "respiration_rate", ">", 30.0, "WARNING"),
    ("BRADYPNEA", "respiration_rate", "<", 8.0, "CRITICAL"),
]


def vital_alerts(df: DataFrame, rules=ALERT_RULES) -> DataFrame:
    """One row per (reading, rule) whose field is known and strictly beyond the threshold.

    All rules are evaluated in a single projection: an array of candidate
    alert structs is filtered and inlined, instead of one scan per rule.
    """
    cands = []
    for alert_type, field, op, thr, sev in rules:
        v = F.col(field).cast("double")
        fires = (v > thr) if op == ">" else (v < thr)
        cands.append(F.struct(
            F.lit(alert_type).alias("alert_type"), F.lit(sev).alias("alert_severity"), v.alias("alert_value"),
            F.lit(thr).alias("threshold"),
            F.concat(F.lit(f"{alert_type}: {field} "), v.cast("string"), F.lit(f" {op} {thr}")).alias("alert_message"),
            F.coalesce(fires, F.lit(False)).alias("fires")))
    fired = F.filter(F.array(*cands), lambda a: a["fires"])
    out = df.select("msg_partition", "msg_offset", "patient_id", "hospital_id", "bed_id", "event_timestamp",
                    F.inline(fired))
    return out.drop("fires")


def alert_episodes(feed: DataFrame, gap_minutes: int = 10) -> DataFrame:
    """A patient's alerts of one type, joined into episodes: the next alert comes at most ``gap_minutes`` later.

    Re-sent messages count once. The worst value is the one farthest beyond the rule's threshold.
    """
    once = feed.select("msg_partition", "msg_offset", "msg_timestamp", "msg_key", "msg_value").dropDuplicates(["msg_key", "msg_value"])
    alerts = vital_alerts(parse_vitals(once)).where("patient_id is not null and event_timestamp is not null")
    series = ["patient_id", "alert_type", "alert_severity"]
    moments = alerts.groupBy(*series, "event_timestamp").agg(
        F.count("*").alias("alerts"), F.max("alert_value").alias("high"), F.min("alert_value").alias("low"))
    by_time = Window.partitionBy(*series).orderBy("event_timestamp")
    pause = F.unix_micros("event_timestamp") - F.unix_micros(F.lag("event_timestamp").over(by_time))
    episodes = moments.withColumn("starts", (pause > gap_minutes * MICROS_PER_MINUTE).cast("int")).withColumn(
        "episode", F.coalesce(F.sum("starts").over(by_time), F.lit(0)))
    upper = F.col("alert_type").isin([kind for kind, _, op, _, _ in ALERT_RULES if op == ">"])
    return episodes.groupBy(*series, "episode").agg(
        F.min("event_timestamp").alias("episode_start"), F.max("event_timestamp").alias("episode_end"),
        F.sum("alerts").alias("alerts"), F.max("high").alias("high"), F.min("low").alias("low")).select(
        *series, "episode_start", "episode_end", "alerts", F.when(upper, F.col("high")).otherwise(F.col("low")).alias("worst_value"))


def _window_aggs():
    return [
        F.avg("heart_rate").alias("avg_hr"), F.min("heart_rate").alias("min_hr"), F.max("heart_rate").alias("max_hr"),
        F.avg("spo2").alias("avg_spo2"), F.min("spo2").alias("min_spo2"),
        F.avg("mean_arterial_pressure").alias("avg_map"), F.avg("respiration_rate").alias("avg_rr"),
        F.avg("temperature").alias("avg_temp"),
        F.count_if(F.coalesce(F.col("alarm_triggered"), F.lit(False))).alias("alarm_count"),
        F.count_if(F.coalesce(F.col("is_critical_vitals"), F.lit(False))).alias("critical_count"),
        F.count(F.lit(1)).alias("reading_count"),
    ]


WINDOW_KEYS = ["patient_id", "hospital_id", "bed_id"]


def _window_select(g: DataFrame) -> DataFrame:
    return g.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *WINDOW_KEYS,
                    "avg_hr", "min_hr", "max_hr", "avg_spo2", "min_spo2", "avg_map", "avg_rr", "avg_temp",
                    "alarm_count", "critical_count", "reading_count")


def vitals_windows(df: DataFrame, length: str = "5 minutes", slide: str = "1 minute") -> DataFrame:
    """Sliding-window vital statistics per patient, hospital and bed (batch definition)."""
    r = df.where(F.col("event_timestamp").isNotNull())
    g = r.groupBy(F.window("event_timestamp", length, slide).alias("w"), *WINDOW_KEYS).agg(*_window_aggs())
    return _window_select(g)


def icu_active_alerts(feed: DataFrame, as_of="2024-12-31 12:00:00") -> DataFrame:
    """Critical readings of the hour up to ``as_of`` with a severity score; re-sent copies once."""
    end = ts_lit(as_of)
    start = end - F.expr("INTERVAL 1 HOUR")
    r = bedside_critical(parse_vitals(feed.select("msg_partition", "msg_offset", "msg_timestamp", "msg_key", "msg_value")))
    r = r.where((F.col("event_timestamp") > start) & (F.col("event_timestamp") <= end)
                & F.coalesce(F.col("critical_vitals_flag"), F.lit(False)))
    r = _once_per_message(r)
    sp, mp, hr = F.col("spo2"), F.col("mean_arterial_pressure"), F.col("heart_rate")
    score = (F.when(sp < 88, 4).when(sp < 92, 3).when(sp < 96, 1).otherwise(0)
             + F.when(mp < 50, 4).when(mp < 65, 3).when(mp < 75, 1).otherwise(0)
             + F.when((hr < 40) | (hr > 150), 3).when((hr < 50) | (hr > 130), 2).otherwise(0))
    return r.select("patient_id", "hospital_id", "bed_id", "event_timestamp", "heart_rate", "spo2",
                    "mean_arterial_pressure", score.cast("int").alias("alert_score"),
                    F.call_function("div", F.unix_micros(end) - F.unix_micros("event_timestamp"),
                                    F.lit(MICROS_PER_MINUTE)).alias("minutes_ago"))


def _once_per_message(r: DataFrame) -> DataFrame:
    """Re-sent copies (same key and body) once: keep the earliest offset, planned as a hash aggregate."""
    cols = [c for c in r.columns if c not in ("msg_key", "msg_value")]
    first = r.groupBy("msg_key", "msg_value").agg(F.min_by(F.struct(*cols), F.struct("msg_partition", "msg_offset")).alias("r"))
    return first.select("msg_key", "msg_value", "r.*")


# ---------------------------------------------------------------- streaming jobs

def vitals_source(spark: SparkSession, path: str | None = None, kafka: dict | None = None,
                  max_per_trigger: int = 100_000, bytes_per_trigger: int | None = None) -> DataFrame:
    """A stream of broker messages: Kafka when options are given, else Parquet files of the feed schema.

    Kafka reads from the latest offset, tolerates lost data and caps intake at
    ``max_per_trigger`` messages per micro-batch. Of landed files, a micro-batch takes one, or as many as
    ``bytes_per_trigger`` holds, so that their tasks keep all cores busy.
    """
    use_utc(spark)
    if kafka:
        opts = {"startingOffsets": "latest", "failOnDataLoss": "false", "maxOffsetsPerTrigger": str(max_per_trigger)}
        opts.update(kafka)
        raw = spark.readStream.format("kafka").options(**opts).load()
        return raw.select(F.col("partition").alias("msg_partition"), F.col("offset").alias("msg_offset"),
                          F.col("timestamp").alias("msg_timestamp"), F.col("key").cast("string").alias("msg_key"),
                          F.col("value").cast("string").alias("msg_value"))
    intake = ("maxBytesPerTrigger", bytes_per_trigger) if bytes_per_trigger else ("maxFilesPerTrigger", 1)
    reader = spark.readStream.schema(FEED_SCHEMA).option(*intake)
    if os.path.isfile(path):
        # a single landed file: watch its folder, admitting only that file name
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def start_portions(spark: SparkSession, path: str, out_path: str, checkpoint: str, most: int = 100_000, once: bool = False,
                   every: str = "10 seconds"):
    """Copy landed files into files of at most ``most`` messages each.

    A file stream takes whole files, so a stream that reads these copies one at a time never takes in more, and goes on
    within a landed file after a stop. Small landed files are copied together, large ones by several tasks.
    """
    w = vitals_source(spark, path, bytes_per_trigger=256 << 20).writeStream.format("parquet").option("maxRecordsPerFile", most).option(
        "checkpointLocation", checkpoint).option("path", out_path)
    return _trigger(w, once, every).start()


def _trigger(writer, once: bool, every: str):
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime=every)


def start_ingest(stream: DataFrame, out_path: str, checkpoint: str, once: bool = False, every: str = "10 seconds"):
    """Append every parsed message to a Parquet vitals table partitioned by hospital.

    A micro-batch may be one small file, so its messages are dealt over all cores to be parsed. The rows of a hospital are
    then written by one task, as one file.
    """
    cores = stream.sparkSession.sparkContext.defaultParallelism
    parsed = readings(stream.repartition(cores)).select(*INGEST_COLUMNS).repartition(cores, "hospital_id")
    w = parsed.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint) \
        .partitionBy("hospital_id").option("path", out_path)
    return _trigger(w, once, every).start()


def start_alerts(stream: DataFrame, out_path: str, checkpoint: str, notify=None, once: bool = False,
                 every: str = "5 seconds"):
    """Store alert rows, then notify once per micro-batch that holds CRITICAL alerts.

    Each micro-batch writes its own ``batch_id=`` folder with overwrite, so a
    replayed batch replaces its earlier output instead of adding duplicates.
    """
    alerts = vital_alerts(readings(stream))

    def sink(batch: DataFrame, batch_id: int):
        folder = f"{out_path.rstrip('/')}/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(folder)
        if notify is not None:  # counted in what was written, so that the messages are parsed once
            critical = batch.sparkSession.read.schema(batch.schema).parquet(folder).where(F.col("alert_severity") == "CRITICAL").count()
            if critical:
                notify(batch_id, critical)

    w = alerts.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return _trigger(w, once, every).start()


def start_windows(stream: DataFrame, out_path: str, checkpoint: str, once: bool = False, every: str = "1 minute",
                  watermark: str = "10 minutes"):
    """Append each closed 5-minute window once; state is kept only until the watermark passes it."""
    r = readings(stream).where(F.col("event_timestamp").isNotNull()).withWatermark("event_timestamp", watermark)
    g = r.groupBy(F.window("event_timestamp", "5 minutes", "1 minute").alias("w"), *WINDOW_KEYS).agg(*_window_aggs())
    w = _window_select(g).writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint) \
        .option("path", out_path)
    return _trigger(w, once, every).start()


def _job_dirs(spark: SparkSession, root: str, job: str):
    tag = hashlib.sha1(os.path.abspath(root).encode()).hexdigest()[:12] if "://" not in root else \
        hashlib.sha1(root.encode()).hexdigest()[:12]
    base = work_dir(spark, f"{job}/{tag}")
    return f"{base}/table", f"{base}/checkpoint"


def run_vitals_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Drain the feed through the ingest stream (available-now trigger), in portions, and return the vitals table."""
    portions, seen = _job_dirs(spark, root, "vitals_portions")
    start_portions(spark, table_path(root, "vitals_feed"), portions, seen, once=True).awaitTermination()
    out, ckpt = _job_dirs(spark, root, "vitals_intake")
    q = start_ingest(vitals_source(spark, portions), out, ckpt, once=True)
    q.awaitTermination()
    return spark.read.parquet(out).select(*INGEST_COLUMNS)


def run_vitals_stream_alerts(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _job_dirs(spark, root, "vitals_alerts")
    q = start_alerts(vitals_source(spark, table_path(root, "vitals_feed"), bytes_per_trigger=256 << 20), out, ckpt, once=True)
    q.awaitTermination()
    cols = ["msg_partition", "msg_offset", "patient_id", "hospital_id", "bed_id", "event_timestamp", "alert_type",
            "alert_severity", "alert_value", "threshold", "alert_message"]
    return spark.read.parquet(out).select(*cols)


def run_vitals_stream_windows(spark: SparkSession, root: str) -> DataFrame:
    """Drain the feed through the watermarked window stream, then close the windows still open.

    In append mode a window is emitted once the watermark passes its end; at
    the end of a bounded run the windows past the final watermark are still
    in state. Those (every batch window the table does not hold yet) are
    computed from the same messages and added to the returned result.
    """
    out, ckpt = _job_dirs(spark, root, "vitals_windows")
    feed = vitals_source(spark, table_path(root, "vitals_feed"), bytes_per_trigger=64 << 20)
    start_windows(feed, out, ckpt, once=True).awaitTermination()
    batch = vitals_windows(readings(Tables(spark, root).vitals_feed))
    if not exists(spark, out):
        return batch
    emitted = spark.read.parquet(out)
    key = ["window_start", *WINDOW_KEYS]
    cond = [emitted[c].eqNullSafe(batch[c]) for c in key]
    still_open = batch.join(emitted.select(*key), cond, "left_anti")
    return emitted.unionByName(still_open)


def run_bedside_critical_flags(spark: SparkSession, root: str) -> DataFrame:
    return bedside_critical_flags(Tables(spark, root).vitals_feed)


def run_icu_active_alerts(spark: SparkSession, root: str) -> DataFrame:
    return icu_active_alerts(Tables(spark, root).vitals_feed)


def run_vital_alert_episodes(spark: SparkSession, root: str, gap_minutes: int = 10) -> DataFrame:
    return alert_episodes(Tables(spark, root).vitals_feed, gap_minutes)
