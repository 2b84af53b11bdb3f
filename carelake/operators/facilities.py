"""Beds and emergency department: occupancy, turnover, ward capacity, ED performance and throughput.

Exact percentiles aggregate a map of distinct values to counts per group, so
a hot ward's memory grows with its distinct cleaning times, not its rows;
``bed_turnover_approx`` offers the bounded-error sketch for very large histories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carelake.functions.common import (
    MICROS_PER_MINUTE,
    count_true,
    dow_sunday0,
    elapsed_hours,
    elapsed_minutes_trunc,
    pct,
    rdiv,
)
from carelake.functions.sqltext import sql_pct, sql_rdiv
from carelake.sources.tables import Tables, once


def _cleaning_minutes():
    return elapsed_minutes_trunc("cleaning_start", "cleaning_end")


def bed_occupancy(beds: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Managed, occupied, available and housekeeping beds and occupancy by hospital, ward and bed type."""
    s = F.col("occupancy_status")
    per = beds.groupBy("hospital_id", "ward", "bed_type").agg(
        F.count(F.lit(1)).alias("m"), F.count_if(s == "Occupied").alias("o"), F.count_if(s == "Available").alias("a"),
        F.count_if(s == "Housekeeping").alias("h"))
    g = per.join(hospitals.select("hospital_id", "hospital_name", "total_beds"), "hospital_id").groupBy(
        "hospital_name", "ward", "bed_type").agg(
        F.max("total_beds").alias("total_beds"), *[F.sum(c).cast("bigint").alias(c) for c in "moah"])
    return g.select("hospital_name", "ward", "bed_type", "total_beds", F.col("m").alias("total_managed_beds"),
                    F.col("o").alias("occupied_beds"), F.col("a").alias("available_beds"),
                    F.col("h").alias("in_housekeeping"), pct("o", "m").alias("occupancy_rate_pct"))


BED_OCCUPANCY_SQL = f"""
WITH g AS (SELECT h.hospital_name, b.ward, b.bed_type, MAX(h.total_beds) AS total_beds, COUNT(*) AS m,
                  COUNT(*) FILTER (WHERE occupancy_status = 'Occupied') AS o,
                  COUNT(*) FILTER (WHERE occupancy_status = 'Available') AS a,
                  COUNT(*) FILTER (WHERE occupancy_status = 'Housekeeping') AS hk
           FROM bed_utilization b JOIN hospitals h ON b.hospital_id = h.hospital_id GROUP BY 1, 2, 3)
SELECT hospital_name, ward, bed_type, total_beds, CAST(m AS BIGINT) AS total_managed_beds, CAST(o AS BIGINT) AS occupied_beds,
       CAST(a AS BIGINT) AS available_beds, CAST(hk AS BIGINT) AS in_housekeeping, {sql_pct('o', 'm')} AS occupancy_rate_pct
FROM g
"""


def hourly_occupancy(beds: DataFrame) -> DataFrame:
    """Occupied share of bed records by hour of occupancy start and ward."""
    b = beds.where(F.col("occupancy_start").isNotNull())
    g = b.groupBy("ward", F.hour("occupancy_start").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("observations"), F.count_if(F.col("occupancy_status") == "Occupied").alias("o"))
    return g.select("ward", F.col("hour_of_day").cast("int"), pct("o", "observations").alias("avg_occupancy_pct"),
                    "observations")


HOURLY_OCCUPANCY_SQL = f"""
WITH g AS (SELECT ward, CAST(hour(occupancy_start) AS INTEGER) AS hour_of_day, COUNT(*) AS n,
                  COUNT(*) FILTER (WHERE occupancy_status = 'Occupied') AS o
           FROM bed_utilization WHERE occupancy_start IS NOT NULL GROUP BY 1, 2)
SELECT ward, hour_of_day, {sql_pct('o', 'n')} AS avg_occupancy_pct, CAST(n AS BIGINT) AS observations FROM g
"""


def _turnover_rows(beds: DataFrame, hospitals: DataFrame) -> DataFrame:
    b = beds.select("hospital_id", "ward", _cleaning_minutes().alias("cm")).where(F.col("cm").isNotNull())
    return b.join(hospitals.select("hospital_id", "hospital_name"), "hospital_id")


def bed_turnover(beds: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Cleaning minutes by hospital and ward: mean, exact interpolated median and 90th percentile."""
    g = _turnover_rows(beds, hospitals).groupBy("hospital_name", "ward").agg(
        F.sum("cm").alias("s"), F.count(F.lit(1)).alias("turnover_events"),
        F.percentile(F.col("cm"), 0.5).alias("median_cleaning_minutes"),
        F.percentile(F.col("cm"), 0.9).alias("p90_cleaning_minutes"))
    return g.select("hospital_name", "ward", rdiv("s", "turnover_events", 1).alias("avg_cleaning_minutes"),
                    "median_cleaning_minutes", "p90_cleaning_minutes", "turnover_events")


BED_TURNOVER_SQL = f"""
WITH b AS (SELECT h.hospital_name, b.ward,
                  CAST(trunc((epoch_us(cleaning_end) - epoch_us(cleaning_start)) / 60000000.0) AS BIGINT) AS cm
           FROM bed_utilization b JOIN hospitals h ON b.hospital_id = h.hospital_id
           WHERE cleaning_start IS NOT NULL AND cleaning_end IS NOT NULL),
g AS (SELECT hospital_name, ward, SUM(cm) AS s, COUNT(*) AS n, quantile_cont(cm, 0.5) AS med, quantile_cont(cm, 0.9) AS p90
      FROM b GROUP BY 1, 2)
SELECT hospital_name, ward, {sql_rdiv('s', 'n', 1)} AS avg_cleaning_minutes, med AS median_cleaning_minutes,
       p90 AS p90_cleaning_minutes, CAST(n AS BIGINT) AS turnover_events
FROM g
"""


def bed_turnover_approx(beds: DataFrame, hospitals: DataFrame, accuracy: int = 1000) -> DataFrame:
    """As ``bed_turnover`` with sketch percentiles: rank error at most ``n / accuracy`` per group."""
    g = _turnover_rows(beds, hospitals).groupBy("hospital_name", "ward").agg(
        F.sum("cm").alias("s"), F.count(F.lit(1)).alias("turnover_events"),
        F.percentile_approx(F.col("cm"), [0.5, 0.9], accuracy).alias("q"))
    return g.select("hospital_name", "ward", rdiv("s", "turnover_events", 1).alias("avg_cleaning_minutes"),
                    F.col("q")[0].cast("int").alias("median_cleaning_minutes"),
                    F.col("q")[1].cast("int").alias("p90_cleaning_minutes"), "turnover_events")


def ward_capacity(beds: DataFrame) -> DataFrame:
    """Ward by status counts and occupancy, with cleaning and occupied-hours statistics."""
    s = F.col("occupancy_status")
    cm = _cleaning_minutes()
    hrs = elapsed_hours("occupancy_start", "occupancy_end")
    g = beds.groupBy("ward").agg(
        F.count_if(s == "Occupied").alias("occupied"), F.count_if(s == "Available").alias("available"),
        F.count_if(s == "Housekeeping").alias("housekeeping"), F.count_if(s == "Maintenance").alias("maintenance"),
        F.count_if(s == "Blocked").alias("blocked"), F.count(F.lit(1)).alias("total"),
        F.avg(cm).alias("avg_cleaning"), F.percentile(cm, 0.5).alias("median_cleaning"),
        F.max(cm).cast("int").alias("max_cleaning"),
        F.avg(hrs).alias("avg_hours_occupied"), F.percentile(hrs, 0.5).alias("median_hours_occupied"))
    return g.select("ward", "occupied", "available", "housekeeping", "maintenance", "blocked", "total",
                    pct("occupied", "total", None).alias("occupancy_pct"), "avg_cleaning", "median_cleaning",
                    "max_cleaning", "avg_hours_occupied", "median_hours_occupied")


# ---------------------------------------------------------------- emergency department

def _visits(visits: DataFrame, *cols: str) -> DataFrame:
    return once(visits, "emergency_visits", *cols)


def _ed_minutes():
    return elapsed_minutes_trunc("arrival_datetime", "discharge_datetime")


def ed_performance(visits: DataFrame, hospitals: DataFrame) -> DataFrame:
    """ED by hospital and month: visits, waits, stay, admissions, left unseen and 72-hour returns."""
    v = _visits(visits, "hospital_id", "arrival_datetime", "discharge_datetime", "wait_time_minutes",
                "door_to_doc_minutes", "admitted_flag", "left_without_seen", "return_within_72h")
    tm = _ed_minutes()
    per = v.groupBy("hospital_id", F.year("arrival_datetime").alias("year"), F.month("arrival_datetime").alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("wait_time_minutes").alias("ws"), F.count("wait_time_minutes").alias("wn"),
        F.sum("door_to_doc_minutes").alias("ds"), F.count("door_to_doc_minutes").alias("dn"),
        F.sum(tm).alias("ts"), F.count(tm).alias("tn"),
        count_true("admitted_flag").alias("adm"), count_true("left_without_seen").alias("lw"),
        count_true("return_within_72h").alias("r72"))
    sums = ["n", "ws", "wn", "ds", "dn", "ts", "tn", "adm", "lw", "r72"]
    g = per.join(hospitals.select("hospital_id", "hospital_name"), "hospital_id").groupBy(
        "hospital_name", "year", "month").agg(*[F.sum(c).alias(c) for c in sums])
    return g.select(
        "hospital_name", F.col("year").cast("int"), F.col("month").cast("int"),
        F.col("n").cast("bigint").alias("total_ed_visits"),
        rdiv("ws", "wn", 1).alias("avg_wait_minutes"), rdiv("ds", "dn", 1).alias("avg_door_to_doc_minutes"),
        rdiv("ts", "tn", 1).alias("avg_total_ed_minutes"),
        F.col("adm").cast("bigint").alias("admitted_count"), pct("adm", "n").alias("admission_rate_pct"),
        F.col("lw").cast("bigint").alias("lwbs_count"), pct("lw", "n").alias("lwbs_rate_pct"),
        F.col("r72").cast("bigint").alias("return_72h_count"),
    )


ED_PERFORMANCE_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM emergency_visits),
g AS (SELECT h.hospital_name, CAST(year(arrival_datetime) AS INTEGER) AS year, CAST(month(arrival_datetime) AS INTEGER) AS month,
             COUNT(*) AS n, SUM(wait_time_minutes) AS ws, COUNT(wait_time_minutes) AS wn,
             SUM(door_to_doc_minutes) AS ds, COUNT(door_to_doc_minutes) AS dn,
             SUM(trunc((epoch_us(discharge_datetime) - epoch_us(arrival_datetime)) / 60000000.0)) AS ts,
             COUNT(discharge_datetime) AS tn,
             COUNT(*) FILTER (WHERE admitted_flag) AS adm, COUNT(*) FILTER (WHERE left_without_seen) AS lw,
             COUNT(*) FILTER (WHERE return_within_72h) AS r72
      FROM v JOIN hospitals h ON v.hospital_id = h.hospital_id GROUP BY 1, 2, 3)
SELECT hospital_name, year, month, CAST(n AS BIGINT) AS total_ed_visits, {sql_rdiv('ws', 'wn', 1)} AS avg_wait_minutes,
       {sql_rdiv('ds', 'dn', 1)} AS avg_door_to_doc_minutes, {sql_rdiv('ts', 'tn', 1)} AS avg_total_ed_minutes,
       CAST(adm AS BIGINT) AS admitted_count, {sql_pct('adm', 'n')} AS admission_rate_pct, CAST(lw AS BIGINT) AS lwbs_count,
       {sql_pct('lw', 'n')} AS lwbs_rate_pct, CAST(r72 AS BIGINT) AS return_72h_count
FROM g
"""

SHORT_DAYS = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]


def ed_volume(visits: DataFrame) -> DataFrame:
    """Visits, mean wait and stay, and high-acuity count by weekday (Sunday 0) and hour of arrival."""
    v = _visits(visits, "arrival_datetime", "discharge_datetime", "wait_time_minutes", "triage_level")
    tm = _ed_minutes()
    g = v.groupBy(dow_sunday0("arrival_datetime").alias("dow_num"), F.hour("arrival_datetime").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("visit_count"), F.sum("wait_time_minutes").alias("ws"),
        F.count("wait_time_minutes").alias("wn"), F.sum(tm).alias("ts"), F.count(tm).alias("tn"),
        F.count_if(F.col("triage_level") <= 2).alias("high_acuity_count"))
    names = F.array(*[F.lit(d) for d in SHORT_DAYS])
    return g.select(F.element_at(names, F.col("dow_num") + 1).alias("day_of_week"), "dow_num",
                    F.col("hour_of_day").cast("int"), "visit_count", rdiv("ws", "wn", 1).alias("avg_wait_minutes"),
                    rdiv("ts", "tn", 1).alias("avg_ed_minutes"), "high_acuity_count")


ED_VOLUME_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM emergency_visits),
g AS (SELECT CAST(dayofweek(arrival_datetime) AS INTEGER) AS dow_num, CAST(hour(arrival_datetime) AS INTEGER) AS hour_of_day,
             COUNT(*) AS n, SUM(wait_time_minutes) AS ws, COUNT(wait_time_minutes) AS wn,
             SUM(trunc((epoch_us(discharge_datetime) - epoch_us(arrival_datetime)) / 60000000.0)) AS ts,
             COUNT(discharge_datetime) AS tn, COUNT(*) FILTER (WHERE triage_level <= 2) AS ha
      FROM v GROUP BY 1, 2)
SELECT ['Sun','Mon','Tue','Wed','Thu','Fri','Sat'][dow_num + 1] AS day_of_week, dow_num, hour_of_day,
       CAST(n AS BIGINT) AS visit_count, {sql_rdiv('ws', 'wn', 1)} AS avg_wait_minutes, {sql_rdiv('ts', 'tn', 1)} AS avg_ed_minutes,
       CAST(ha AS BIGINT) AS high_acuity_count
FROM g
"""


def ed_triage_mix(visits: DataFrame) -> DataFrame:
    """Yearly triage-level mix of visits with waits and admission rate."""
    v = _visits(visits, "arrival_datetime", "triage_level", "wait_time_minutes", "door_to_doc_minutes", "admitted_flag")
    g = v.groupBy(F.year("arrival_datetime").alias("year"), "triage_level").agg(
        F.count(F.lit(1)).alias("visit_count"), F.sum("wait_time_minutes").alias("ws"),
        F.count("wait_time_minutes").alias("wn"), F.sum("door_to_doc_minutes").alias("ds"),
        F.count("door_to_doc_minutes").alias("dn"), count_true("admitted_flag").alias("adm"))
    year_total = F.sum("visit_count").over(Window.partitionBy("year"))
    return g.select(F.col("year").cast("int"), "triage_level", "visit_count",
                    pct(F.col("visit_count"), year_total).alias("pct_of_visits"),
                    rdiv("ws", "wn", 1).alias("avg_wait_minutes"), rdiv("ds", "dn", 1).alias("avg_door_to_doc"),
                    pct("adm", "visit_count").alias("admission_rate_pct"))


ED_TRIAGE_MIX_SQL = f"""
WITH g AS (SELECT CAST(year(arrival_datetime) AS INTEGER) AS year, triage_level, COUNT(*) AS n,
                  SUM(wait_time_minutes) AS ws, COUNT(wait_time_minutes) AS wn, SUM(door_to_doc_minutes) AS ds,
                  COUNT(door_to_doc_minutes) AS dn, COUNT(*) FILTER (WHERE admitted_flag) AS adm
           FROM (SELECT DISTINCT * FROM emergency_visits) GROUP BY 1, 2)
SELECT year, triage_level, CAST(n AS BIGINT) AS visit_count, {sql_pct('n', 'SUM(n) OVER (PARTITION BY year)')} AS pct_of_visits,
       {sql_rdiv('ws', 'wn', 1)} AS avg_wait_minutes, {sql_rdiv('ds', 'dn', 1)} AS avg_door_to_doc,
       {sql_pct('adm', 'n')} AS admission_rate_pct
FROM g
"""


def ed_throughput(visits: DataFrame, top_hours: int = 3) -> DataFrame:
    """ED throughput board: per hour, top hours, triage, disposition and overall, from one grouping-sets aggregate."""
    v = _visits(visits, "arrival_datetime", "triage_level", "disposition", "wait_time_minutes", "door_to_doc_minutes",
                "left_without_seen", "return_within_72h").select(
        "*", F.hour("arrival_datetime").alias("hour"))
    aggs = [F.count(F.lit(1)).alias("visits"), F.avg("wait_time_minutes").alias("avg_wait"),
            F.count_if(F.coalesce(F.col("left_without_seen"), F.lit(False))).alias("lw"),
            F.avg("door_to_doc_minutes").alias("avg_door_to_doc"),
            F.count_if(F.coalesce(F.col("return_within_72h"), F.lit(False))).alias("r72")]
    parts = {
        "hour": v.groupBy(F.col("hour").cast("string").alias("group_value")).agg(*aggs),
        "triage": v.groupBy(F.col("triage_level").cast("string").alias("group_value")).agg(*aggs),
        "disposition": v.groupBy(F.col("disposition").alias("group_value")).agg(*aggs),
        "overall": v.groupBy(F.lit("all").alias("group_value")).agg(*aggs),
    }
    rows = None
    for section, df in parts.items():
        df = df.select(F.lit(section).alias("section"), "*")
        rows = df if rows is None else rows.unionByName(df)
    total = F.sum(F.when(F.col("section") == "overall", F.col("visits"))).over(Window.partitionBy())
    rows = rows.select("section", "group_value", "visits", "avg_wait",
                       pct("lw", "visits", None).alias("lwbs_rate_pct"), "avg_door_to_doc",
                       pct(F.col("visits"), total, None).alias("share_pct"),
                       pct("r72", "visits", None).alias("return_72h_rate_pct"))
    top = rows.where(F.col("section") == "hour").withColumn(
        "rk", F.row_number().over(Window.orderBy(F.col("visits").desc(), F.col("group_value").try_cast("int").asc_nulls_last()))
    ).where(F.col("rk") <= top_hours).drop("rk").withColumn("section", F.lit("top_hour"))
    return rows.unionByName(top)


ED_THROUGHPUT_SQL = """
WITH v AS (SELECT DISTINCT *, hour(arrival_datetime) AS hr FROM emergency_visits),
r AS (
  SELECT 'hour' AS section, CAST(hr AS VARCHAR) AS group_value, COUNT(*) AS visits, AVG(wait_time_minutes) AS avg_wait,
         COUNT(*) FILTER (WHERE left_without_seen) AS lw, AVG(door_to_doc_minutes) AS dd,
         COUNT(*) FILTER (WHERE return_within_72h) AS r72 FROM v GROUP BY 2
  UNION ALL SELECT 'triage', CAST(triage_level AS VARCHAR), COUNT(*), AVG(wait_time_minutes),
         COUNT(*) FILTER (WHERE left_without_seen), AVG(door_to_doc_minutes), COUNT(*) FILTER (WHERE return_within_72h) FROM v GROUP BY 2
  UNION ALL SELECT 'disposition', disposition, COUNT(*), AVG(wait_time_minutes),
         COUNT(*) FILTER (WHERE left_without_seen), AVG(door_to_doc_minutes), COUNT(*) FILTER (WHERE return_within_72h) FROM v GROUP BY 2
  UNION ALL SELECT 'overall', 'all', COUNT(*), AVG(wait_time_minutes),
         COUNT(*) FILTER (WHERE left_without_seen), AVG(door_to_doc_minutes), COUNT(*) FILTER (WHERE return_within_72h) FROM v
), s AS (
  SELECT section, group_value, CAST(visits AS BIGINT) AS visits, avg_wait, lw * 100.0 / visits AS lwbs_rate_pct,
         dd AS avg_door_to_doc, visits * 100.0 / (SELECT COUNT(*) FROM v) AS share_pct, r72 * 100.0 / visits AS return_72h_rate_pct
  FROM r
)
SELECT * FROM s
UNION ALL
SELECT 'top_hour', group_value, visits, avg_wait, lwbs_rate_pct, avg_door_to_doc, share_pct, return_72h_rate_pct
FROM (SELECT * FROM s WHERE section = 'hour' ORDER BY visits DESC, CAST(group_value AS INTEGER) NULLS LAST LIMIT 3)
"""


def run_bed_occupancy(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return bed_occupancy(t.bed_utilization, t.hospitals)


def run_hourly_occupancy(spark: SparkSession, root: str) -> DataFrame:
    return hourly_occupancy(Tables(spark, root).bed_utilization)


def run_bed_turnover(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return bed_turnover(t.bed_utilization, t.hospitals)


def run_bed_turnover_approx(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return bed_turnover_approx(t.bed_utilization, t.hospitals)


def run_ward_capacity(spark: SparkSession, root: str) -> DataFrame:
    return ward_capacity(Tables(spark, root).bed_utilization)


def run_ed_performance(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ed_performance(t.emergency_visits, t.hospitals)


def run_ed_volume(spark: SparkSession, root: str) -> DataFrame:
    return ed_volume(Tables(spark, root).emergency_visits)


def run_ed_triage_mix(spark: SparkSession, root: str) -> DataFrame:
    return ed_triage_mix(Tables(spark, root).emergency_visits)


def run_ed_throughput(spark: SparkSession, root: str) -> DataFrame:
    return ed_throughput(Tables(spark, root).emergency_visits)


WARD_CAPACITY_SQL = """
WITH b AS (SELECT *, CAST(trunc((epoch_us(cleaning_end) - epoch_us(cleaning_start)) / 60000000.0) AS BIGINT) AS cm,
                  (epoch_us(occupancy_end) - epoch_us(occupancy_start)) / 3600000000.0 AS hrs FROM bed_utilization)
SELECT ward, CAST(COUNT(*) FILTER (WHERE occupancy_status = 'Occupied') AS BIGINT) AS occupied,
       CAST(COUNT(*) FILTER (WHERE occupancy_status = 'Available') AS BIGINT) AS available,
       CAST(COUNT(*) FILTER (WHERE occupancy_status = 'Housekeeping') AS BIGINT) AS housekeeping,
       CAST(COUNT(*) FILTER (WHERE occupancy_status = 'Maintenance') AS BIGINT) AS maintenance,
       CAST(COUNT(*) FILTER (WHERE occupancy_status = 'Blocked') AS BIGINT) AS blocked, CAST(COUNT(*) AS BIGINT) AS total,
       COUNT(*) FILTER (WHERE occupancy_status = 'Occupied') * 100.0 / COUNT(*) AS occupancy_pct,
       AVG(cm) AS avg_cleaning, quantile_cont(cm, 0.5) AS median_cleaning, CAST(MAX(cm) AS INTEGER) AS max_cleaning,
       AVG(hrs) AS avg_hours_occupied, quantile_cont(hrs, 0.5) AS median_hours_occupied
FROM b GROUP BY ward
"""
