"""Reporting views and operations KPIs: per-hospital dailies, scorecards, patient 360, census, trends.

Every fact table is aggregated to the view's grain before the join, so the
joins only ever see one row per hospital or per patient.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carelake.functions.common import (
    DEFAULT_AS_OF,
    as_date,
    count_true,
    date_lit,
    elapsed_days,
    fold_status,
    is_live_discharge,
    month_start,
    pct,
    rdiv,
    ts_lit,
    weekday_monday0,
)
from carelake.functions.sqltext import SQL_DOB, SQL_GENDER, SQL_LATEST_PATIENT, sql_elapsed_days, sql_fold, sql_pct, sql_rdiv
from carelake.operators.cleaning import current_patients
from carelake.sources.tables import Tables, once


def _zero(c: str):
    """A count that is 0 when the left-joined side had no rows."""
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)


def daily_operations(hospitals: DataFrame, beds: DataFrame, admissions: DataFrame, visits: DataFrame,
                     as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per hospital: bed counts and occupancy; the day's admissions, discharges, ED visits and mean wait."""
    day = as_date(as_of)
    b = beds.groupBy("hospital_id").agg(F.count(F.lit(1)).alias("total_managed_beds"),
                                        F.count_if(F.col("occupancy_status") == "Occupied").alias("occupied_beds"))
    a = once(admissions, "admissions", "hospital_id", "admit_date", "discharge_date").groupBy("hospital_id").agg(
        F.count_if(F.to_date("admit_date") == F.lit(day)).alias("admissions_today"),
        F.count_if(F.to_date("discharge_date") == F.lit(day)).alias("discharges_today"))
    v = once(visits, "emergency_visits", "hospital_id", "arrival_datetime", "wait_time_minutes").where(
        F.to_date("arrival_datetime") == F.lit(day)).groupBy("hospital_id").agg(
        F.count(F.lit(1)).alias("ed_visits_today"), F.sum("wait_time_minutes").alias("ws"),
        F.count("wait_time_minutes").alias("wn"))
    j = hospitals.select("hospital_id", "hospital_name", "total_beds").join(b, "hospital_id", "left").join(
        a, "hospital_id", "left").join(v, "hospital_id", "left")
    z = _zero
    return j.select("hospital_id", "hospital_name", "total_beds", z("total_managed_beds"), z("occupied_beds"),
                    pct("occupied_beds", "total_managed_beds").alias("occupancy_rate_pct"), z("admissions_today"),
                    z("discharges_today"), z("ed_visits_today"), rdiv("ws", "wn", 1).alias("avg_ed_wait_today"))


DAILY_OPERATIONS_SQL = f"""
WITH b AS (SELECT hospital_id, COUNT(*) AS m, COUNT(*) FILTER (WHERE occupancy_status = 'Occupied') AS o
           FROM bed_utilization GROUP BY 1),
a AS (SELECT hospital_id, COUNT(*) FILTER (WHERE CAST(admit_date AS DATE) = DATE '2024-12-31') AS ad,
             COUNT(*) FILTER (WHERE CAST(discharge_date AS DATE) = DATE '2024-12-31') AS dc
      FROM (SELECT DISTINCT * FROM admissions) GROUP BY 1),
v AS (SELECT hospital_id, COUNT(*) AS n, SUM(wait_time_minutes) AS ws, COUNT(wait_time_minutes) AS wn
      FROM (SELECT DISTINCT * FROM emergency_visits) WHERE CAST(arrival_datetime AS DATE) = DATE '2024-12-31' GROUP BY 1)
SELECT h.hospital_id, h.hospital_name, h.total_beds, CAST(COALESCE(m, 0) AS BIGINT) AS total_managed_beds,
       CAST(COALESCE(o, 0) AS BIGINT) AS occupied_beds, {sql_pct('o', 'm')} AS occupancy_rate_pct,
       CAST(COALESCE(ad, 0) AS BIGINT) AS admissions_today, CAST(COALESCE(dc, 0) AS BIGINT) AS discharges_today,
       CAST(COALESCE(n, 0) AS BIGINT) AS ed_visits_today, {sql_rdiv('ws', 'wn', 1)} AS avg_ed_wait_today
FROM hospitals h LEFT JOIN b ON h.hospital_id = b.hospital_id LEFT JOIN a ON h.hospital_id = a.hospital_id
LEFT JOIN v ON h.hospital_id = v.hospital_id
"""


def hospital_scorecard(hospitals: DataFrame, admissions: DataFrame, visits: DataFrame, billing: DataFrame,
                       as_of=DEFAULT_AS_OF) -> DataFrame:
    """One-year scorecard per hospital; ``(as_of - 365 days, as_of]`` on each table's own time column."""
    end = ts_lit(as_of)
    start = end - F.expr("INTERVAL 365 DAYS")
    a = once(admissions, "admissions", "hospital_id", "patient_id", "admit_date", "discharge_date", "discharge_status",
             "readmission_within_30d")
    inw = (F.col("admit_date") > start) & (F.col("admit_date") <= end)
    los = F.when(inw, elapsed_days("admit_date", "discharge_date"))
    flag = F.when(inw, F.col("readmission_within_30d"))
    ag = a.withColumn("discharge_status", fold_status("discharge_status")).groupBy("hospital_id").agg(
        F.count_if(inw).alias("admissions_365d"), F.count_if(F.coalesce(flag, F.lit(False))).alias("rt"),
        F.count(flag).alias("rk"), F.count_if(inw & (F.col("discharge_status") == "Expired")).alias("dead"),
        F.sum(los).alias("ls"), F.count(los).alias("ln"))
    patients_ever = a.select("hospital_id", "patient_id").distinct().groupBy("hospital_id").agg(
        F.count("patient_id").alias("total_patients"))
    v = once(visits, "emergency_visits", "hospital_id", "arrival_datetime", "wait_time_minutes", "left_without_seen").where(
        (F.col("arrival_datetime") > start) & (F.col("arrival_datetime") <= end)).groupBy("hospital_id").agg(
        F.count(F.lit(1)).alias("ed_visits_365d"), F.sum("wait_time_minutes").alias("ws"),
        F.count("wait_time_minutes").alias("wn"), count_true("left_without_seen").alias("lw"))
    sd = F.col("service_date").cast("timestamp")
    b = once(billing, "billing", "hospital_id", "service_date", "gross_amount").where((sd > start) & (sd <= end)).groupBy(
        "hospital_id").agg(F.sum("gross_amount").alias("gs"), F.count("gross_amount").alias("gn"))
    j = (hospitals.select("hospital_id", "hospital_name", "hospital_type").join(ag, "hospital_id", "left")
         .join(patients_ever, "hospital_id", "left").join(v, "hospital_id", "left").join(b, "hospital_id", "left"))
    z = _zero
    return j.select("hospital_id", "hospital_name", "hospital_type", z("admissions_365d"),
                    pct("rt", "rk").alias("readmission_rate_pct"), pct("dead", "admissions_365d").alias("mortality_rate_pct"),
                    rdiv("ls", "ln", 2).alias("avg_los"), z("ed_visits_365d"), rdiv("ws", "wn", 2).alias("avg_ed_wait"),
                    pct("lw", "ed_visits_365d").alias("lwbs_rate_pct"), rdiv("gs", "gn", 2).alias("avg_charge"),
                    z("total_patients"))


HOSPITAL_SCORECARD_SQL = f"""
WITH ad AS (SELECT DISTINCT admission_id, hospital_id, patient_id, admit_date, discharge_date, {sql_fold()} AS st,
                   readmission_within_30d AS r30 FROM admissions),
a AS (SELECT hospital_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE r30) AS rt, COUNT(r30) AS rk,
             COUNT(*) FILTER (WHERE st = 'Expired') AS dead, SUM({sql_elapsed_days('admit_date', 'discharge_date')}) AS ls,
             COUNT(discharge_date) AS ln
      FROM ad WHERE admit_date > TIMESTAMP '2024-01-01 00:00:00' AND admit_date <= TIMESTAMP '2024-12-31 00:00:00' GROUP BY 1),
pe AS (SELECT hospital_id, COUNT(DISTINCT patient_id) AS tp FROM ad GROUP BY 1),
v AS (SELECT hospital_id, COUNT(*) AS n, SUM(wait_time_minutes) AS ws, COUNT(wait_time_minutes) AS wn,
             COUNT(*) FILTER (WHERE left_without_seen) AS lw FROM (SELECT DISTINCT * FROM emergency_visits)
      WHERE arrival_datetime > TIMESTAMP '2024-01-01 00:00:00' AND arrival_datetime <= TIMESTAMP '2024-12-31 00:00:00' GROUP BY 1),
b AS (SELECT hospital_id, SUM(gross_amount) AS gs, COUNT(gross_amount) AS gn FROM (SELECT DISTINCT * FROM billing)
      WHERE service_date > DATE '2024-01-01' AND service_date <= DATE '2024-12-31' GROUP BY 1)
SELECT h.hospital_id, h.hospital_name, h.hospital_type, CAST(COALESCE(a.n, 0) AS BIGINT) AS admissions_365d,
       {sql_pct('rt', 'rk')} AS readmission_rate_pct, {sql_pct('dead', 'a.n')} AS mortality_rate_pct,
       {sql_rdiv('ls', 'ln', 2)} AS avg_los, CAST(COALESCE(v.n, 0) AS BIGINT) AS ed_visits_365d,
       {sql_rdiv('ws', 'wn', 2)} AS avg_ed_wait, {sql_pct('lw', 'v.n')} AS lwbs_rate_pct, {sql_rdiv('gs', 'gn', 2)} AS avg_charge,
       CAST(COALESCE(tp, 0) AS BIGINT) AS total_patients
FROM hospitals h LEFT JOIN a ON h.hospital_id = a.hospital_id LEFT JOIN pe ON h.hospital_id = pe.hospital_id
LEFT JOIN v ON h.hospital_id = v.hospital_id LEFT JOIN b ON h.hospital_id = b.hospital_id
"""


def patient_360(patients: DataFrame, admissions: DataFrame, appointments: DataFrame, diagnoses: DataFrame,
                billing: DataFrame, labs: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per patient joining demographics with per-patient summaries of every fact table."""
    p = current_patients(patients, as_of, ["gender", "age", "insurance_plan_type", "address_state"])
    los = elapsed_days("admit_date", "discharge_date")
    a = once(admissions, "admissions", "patient_id", "admit_date", "discharge_date", "readmission_within_30d").groupBy(
        "patient_id").agg(F.count(F.lit(1)).alias("total_admissions"),
                          count_true("readmission_within_30d").alias("readmissions_30d"),
                          F.avg(los).alias("avg_los"), F.max("admit_date").alias("last_admission"))
    ap = once(appointments, "appointments", "patient_id", "appointment_status").groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("total_appointments"), F.count_if(F.col("appointment_status") == "No-Show").alias("no_shows"))
    d = once(diagnoses, "diagnoses", "patient_id", "icd10_code", "chronic_flag").groupBy("patient_id", "icd10_code").agg(
        F.bool_or(F.coalesce(F.col("chronic_flag"), F.lit(False))).alias("chronic")).groupBy("patient_id").agg(
        F.count("icd10_code").alias("distinct_diagnoses"), F.count_if(F.col("chronic") & F.col("icd10_code").isNotNull())
        .alias("chronic_conditions"))
    b = once(billing, "billing", "patient_id", "gross_amount", "insurance_paid", "patient_paid").groupBy("patient_id").agg(
        F.sum("gross_amount").alias("total_charges"),
        F.sum(F.coalesce(F.col("insurance_paid"), F.lit(0)) + F.coalesce(F.col("patient_paid"), F.lit(0)))
        .cast("decimal(23,2)").alias("total_paid"))
    lab = labs.groupBy("patient_id").agg(F.count(F.lit(1)).alias("total_labs"),
                                         count_true("critical_flag").alias("critical_labs"))
    j = p.join(a, "patient_id", "left").join(ap, "patient_id", "left").join(d, "patient_id", "left").join(
        b, "patient_id", "left").join(lab, "patient_id", "left")
    z = _zero
    return j.select("patient_id", "gender", "age", "insurance_plan_type", "address_state", z("total_admissions"),
                    z("readmissions_30d"), "avg_los", "last_admission", z("total_appointments"), z("no_shows"),
                    z("distinct_diagnoses"), z("chronic_conditions"), "total_charges", "total_paid", z("total_labs"),
                    z("critical_labs"))


def census(admissions: DataFrame) -> DataFrame:
    """Inpatient census counts over all admission rows."""
    a = once(admissions, "admissions", "discharge_status", "admission_type", "ward", "readmission_within_30d")
    return a.agg(F.count_if(F.col("discharge_status") == "Still Admitted").alias("still_admitted"),
                 F.count_if(F.col("admission_type") == "Emergency").alias("emergency_admits"),
                 F.count_if(F.col("ward") == "ICU").alias("icu_stays"),
                 count_true("readmission_within_30d").alias("readmit_flagged"))


CENSUS_SQL = """
SELECT COUNT(*) FILTER (WHERE discharge_status = 'Still Admitted') AS still_admitted,
       COUNT(*) FILTER (WHERE admission_type = 'Emergency') AS emergency_admits,
       COUNT(*) FILTER (WHERE ward = 'ICU') AS icu_stays, COUNT(*) FILTER (WHERE readmission_within_30d) AS readmit_flagged
FROM (SELECT DISTINCT * FROM admissions)
"""

QUALITY_DIMENSIONS = ("ward", "hospital_id", "month", "overall")


def quality_by_dimension(admissions: DataFrame, dim: str = "overall") -> DataFrame:
    """Admissions, readmission rate, mean stay and mortality by ward, hospital, admit month or overall."""
    a = once(admissions, "admissions", "ward", "hospital_id", "admit_date", "discharge_date", "discharge_status",
             "readmission_within_30d")
    if dim == "overall":
        value = F.lit("all")
    elif dim == "month":
        value = F.date_format(month_start("admit_date"), "yyyy-MM-dd")
    elif dim in ("ward", "hospital_id"):
        value = F.col(dim).cast("string")
    else:
        raise ValueError(f"unknown dimension {dim!r}")
    los = elapsed_days("admit_date", "discharge_date")
    g = a.groupBy(value.alias("group_value")).agg(
        F.count(F.lit(1)).alias("admissions"), count_true("readmission_within_30d").alias("rt"),
        F.count("readmission_within_30d").alias("rk"), F.avg(los).alias("avg_los"),
        F.count_if(fold_status("discharge_status") == "Expired").alias("dead"))
    return g.select(F.lit(dim).alias("dimension"), "group_value", "admissions",
                    pct("rt", "rk", None).alias("readmission_rate_pct"), "avg_los",
                    pct("dead", "admissions", None).alias("mortality_pct"))


def quality_by_dimensions(admissions: DataFrame, dims=QUALITY_DIMENSIONS) -> DataFrame:
    out = None
    for d in dims:
        q = quality_by_dimension(admissions, d)
        out = q if out is None else out.unionByName(q)
    return out


QUALITY_BY_DIMENSION_SQL = f"""
WITH a AS (SELECT DISTINCT admission_id, ward, hospital_id, admit_date, discharge_date, {sql_fold()} AS st,
                  readmission_within_30d AS r30, {sql_elapsed_days('admit_date', 'discharge_date')} AS los FROM admissions),
u AS (SELECT 'ward' AS dimension, ward AS group_value, * FROM a
      UNION ALL SELECT 'hospital_id', hospital_id, * FROM a
      UNION ALL SELECT 'month', strftime(date_trunc('month', admit_date), '%Y-%m-%d'), * FROM a
      UNION ALL SELECT 'overall', 'all', * FROM a)
SELECT dimension, group_value, CAST(COUNT(*) AS BIGINT) AS admissions,
       COUNT(*) FILTER (WHERE r30) * 100.0 / NULLIF(COUNT(r30), 0) AS readmission_rate_pct, AVG(los) AS avg_los,
       COUNT(*) FILTER (WHERE st = 'Expired') * 100.0 / COUNT(*) AS mortality_pct
FROM u GROUP BY dimension, group_value
"""


def _daily_counts(admissions: DataFrame) -> DataFrame:
    return once(admissions, "admissions", "admit_date").groupBy(F.to_date("admit_date").alias("admit_day")).agg(
        F.count(F.lit(1)).alias("admissions"))


def daily_admissions(admissions: DataFrame) -> DataFrame:
    """Daily admissions with a 7-row rolling mean and the mean per weekday (Monday 0).

    The windows run over the daily series (one row per day), not over raw admissions.
    """
    g = _daily_counts(admissions).withColumn("weekday", weekday_monday0("admit_day"))
    roll = Window.orderBy("admit_day").rowsBetween(-6, 0)
    return g.select("admit_day", "weekday", "admissions", F.avg("admissions").over(roll).alias("rolling_mean_7"),
                    F.avg("admissions").over(Window.partitionBy("weekday")).alias("weekday_mean"))


DAILY_ADMISSIONS_SQL = """
WITH g AS (SELECT CAST(admit_date AS DATE) AS d, COUNT(*) AS n FROM (SELECT DISTINCT * FROM admissions) GROUP BY 1)
SELECT d AS admit_day, CAST(isodow(d) - 1 AS INTEGER) AS weekday, CAST(n AS BIGINT) AS admissions,
       AVG(n) OVER (ORDER BY d ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_mean_7,
       AVG(n) OVER (PARTITION BY isodow(d)) AS weekday_mean
FROM g
"""


def forecast_admissions(admissions: DataFrame, horizon: int = 14, min_days: int = 14) -> DataFrame:
    """Least-squares trend of daily admissions on (1, t, weekday, month) with a ``horizon``-day forecast.

    The 4x4 normal equations are summed on the executors; only those 20 numbers
    reach the driver, which takes the minimum-norm solution (pseudo-inverse).
    """
    spark = admissions.sparkSession
    g = _daily_counts(admissions)
    t = (F.row_number().over(Window.orderBy("admit_day")) - 1).cast("double")
    x = g.select("admit_day", t.alias("t"), weekday_monday0("admit_day").cast("double").alias("wd"),
                 F.month("admit_day").cast("double").alias("mo"), F.col("admissions").cast("double").alias("y"))
    feats = ["one", "t", "wd", "mo"]
    xe = x.withColumn("one", F.lit(1.0))
    sums = [F.sum(F.col(a) * F.col(b)).alias(f"{a}_{b}") for i, a in enumerate(feats) for b in feats[i:]]
    sums += [F.sum(F.col(a) * F.col("y")).alias(f"{a}_y") for a in feats]
    row = xe.agg(F.count(F.lit(1)).alias("n"), F.max("admit_day").alias("last"), *sums).first()
    schema = "day date, kind string, value double"
    if row is None or row["n"] < min_days:
        return spark.createDataFrame([], schema)
    gram = np.zeros((4, 4))
    for i, a in enumerate(feats):
        for j, b in enumerate(feats[i:], start=i):
            gram[i, j] = gram[j, i] = row[f"{a}_{b}"]
    rhs = np.array([row[f"{a}_y"] for a in feats])
    beta = np.linalg.pinv(gram, rcond=1e-12) @ rhs
    b0, b1, b2, b3 = (float(v) for v in beta)
    fitted = x.select(F.col("admit_day").alias("day"), F.lit("fitted").alias("kind"),
                      (b0 + b1 * F.col("t") + b2 * F.col("wd") + b3 * F.col("mo")).alias("value"))
    n = int(row["n"])
    future = spark.range(1, horizon + 1).select(F.date_add(F.lit(row["last"]), F.col("id").cast("int")).alias("day"),
                                                (F.col("id") - 1 + n).cast("double").alias("t"))
    fc = future.select("day", F.lit("forecast").alias("kind"), F.greatest(
        F.lit(0.0), b0 + b1 * F.col("t") + b2 * weekday_monday0("day") + b3 * F.month("day")).alias("value"))
    return fitted.unionByName(fc)


# ---------------------------------------------------------------- executive KPIs

# Executive KPI targets: (kpi, target, direction where 'max' means lower is better).
KPI_TARGETS = [
    ("bed_occupancy_pct", 85.0, "band"),
    ("readmission_30d_pct", 15.6, "max"),
    ("net_revenue", None, None),
    ("claim_approval_pct", 88.0, "min"),
    ("avg_length_of_stay_days", None, None),
    ("patient_rating", 8.0, "min"),
    ("door_to_doctor_minutes", 30.0, "max"),
    ("return_72h_pct", 3.0, "max"),
    ("bad_debt_amount", 100000.0, "max"),
]


def executive_kpis(beds: DataFrame, admissions: DataFrame, billing: DataFrame, claims: DataFrame, visits: DataFrame,
                   feedback: DataFrame | None = None) -> DataFrame:
    """Executive KPI rows (kpi, value, target, status); each KPI is one global aggregate of its table.

    Patient rating needs a feedback table (``overall_rating``); without one its value is null.
    """
    occ = beds.agg(pct(F.count_if(F.col("occupancy_status") == "Occupied"), F.count(F.lit(1)), None)).scalar()
    a = once(admissions, "admissions", "admit_date", "discharge_date", "readmission_within_30d")
    readm = a.agg(pct(count_true("readmission_within_30d"), F.count("readmission_within_30d"), None)).scalar()
    los = a.agg(F.avg(elapsed_days("admit_date", "discharge_date").cast("double"))).scalar()
    b = once(billing, "billing", "gross_amount", "insurance_adjustment", "amount_due", "bad_debt_flag")
    net = b.agg((F.sum("gross_amount") - F.coalesce(F.sum("insurance_adjustment"), F.lit(0))).cast("double")).scalar()
    bad = b.agg(F.coalesce(F.sum(F.when(F.coalesce(F.col("bad_debt_flag"), F.lit(False)), F.col("amount_due"))),
                           F.lit(0)).cast("double")).scalar()
    c = once(claims, "insurance_claims", "claim_status")
    appr = c.agg(pct(F.count_if(F.col("claim_status").isin("Approved", "Paid")), F.count(F.lit(1)), None)).scalar()
    v = once(visits, "emergency_visits", "door_to_doc_minutes", "return_within_72h")
    d2d = v.agg(F.avg("door_to_doc_minutes").cast("double")).scalar()
    ret = v.agg(pct(count_true("return_within_72h"), F.count("return_within_72h"), None)).scalar()
    rating = feedback.agg(F.avg("overall_rating").cast("double")).scalar() if feedback is not None else F.lit(None).cast("double")
    values = {"bed_occupancy_pct": occ, "readmission_30d_pct": readm, "net_revenue": net, "claim_approval_pct": appr,
              "avg_length_of_stay_days": los, "patient_rating": rating, "door_to_doctor_minutes": d2d,
              "return_72h_pct": ret, "bad_debt_amount": bad}
    spark = admissions.sparkSession
    base = spark.range(1).select(F.array(*[F.struct(F.lit(k).alias("kpi"), F.lit(i).alias("ord"),
                                                     values[k].cast("double").alias("value"))
                                           for i, (k, _, _) in enumerate(KPI_TARGETS)]).alias("r"))
    rows = base.select(F.inline("r"))
    targets = spark.createDataFrame([(k, t, d) for k, t, d in KPI_TARGETS], "kpi string, target double, direction string")
    j = rows.join(F.broadcast(targets), "kpi")
    v_, t_ = F.col("value"), F.col("target")
    status = (F.when(v_.isNull(), "No data").when(F.col("direction").isNull(), "Info")
              .when(F.col("direction") == "max", F.when(v_ > t_, "Off target").otherwise("On target"))
              .when(F.col("direction") == "min", F.when(v_ < t_, "Off target").otherwise("On target"))
              .otherwise(F.when((v_ < 80) | (v_ > 90), "Off target").otherwise("On target")))
    return j.select("kpi", "value", "target", "direction", status.alias("status"), "ord").orderBy("ord").drop("ord")


# Findings raised from KPI thresholds: (kpi, priority, area, test, threshold).
FINDING_RULES = [
    ("readmission_30d_pct", "High", "Clinical quality", ">", 15.6),
    ("claim_approval_pct", "High", "Revenue cycle", "<", 88.0),
    ("door_to_doctor_minutes", "High", "Emergency flow", ">", 30.0),
    ("bed_occupancy_pct", "Watch", "Capacity", "outside", (80.0, 90.0)),
    ("patient_rating", "Watch", "Patient experience", "<", 8.0),
]


def executive_findings(kpis: DataFrame) -> DataFrame:
    """Findings from KPI thresholds; a single 'Stable' row when none fires."""
    v = F.col("value")
    parts = None
    for kpi, priority, area, test, thr in FINDING_RULES:
        if test == ">":
            fires = v > thr
        elif test == "<":
            fires = v < thr
        else:
            fires = (v < thr[0]) | (v > thr[1])
        f = kpis.where((F.col("kpi") == kpi) & v.isNotNull() & fires).select(
            F.lit(priority).alias("priority"), F.lit(area).alias("area"), "kpi", "value")
        parts = f if parts is None else parts.unionByName(f)
    fired = parts.agg(F.count(F.lit(1))).scalar()
    stable = kpis.sparkSession.range(1).where(fired == 0).select(
        F.lit("Stable").alias("priority"), F.lit("Network health").alias("area"), F.lit(None).cast("string").alias("kpi"),
        F.lit(None).cast("double").alias("value"))
    return parts.unionByName(stable)


# ---------------------------------------------------------------- jobs

def run_daily_operations(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return daily_operations(t.hospitals, t.bed_utilization, t.admissions, t.emergency_visits)


def run_hospital_scorecard(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return hospital_scorecard(t.hospitals, t.admissions, t.emergency_visits, t.billing)


def run_patient_360(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return patient_360(t.patients, t.admissions, t.appointments, t.diagnoses, t.billing, t.lab_results)


def run_census(spark: SparkSession, root: str) -> DataFrame:
    return census(Tables(spark, root).admissions)


def run_quality_by_dimension(spark: SparkSession, root: str) -> DataFrame:
    return quality_by_dimensions(Tables(spark, root).admissions)


def run_daily_admissions(spark: SparkSession, root: str) -> DataFrame:
    return daily_admissions(Tables(spark, root).admissions)


def run_forecast_admissions(spark: SparkSession, root: str) -> DataFrame:
    return forecast_admissions(Tables(spark, root).admissions)


def _kpis(spark, root):
    t = Tables(spark, root)
    return executive_kpis(t.bed_utilization, t.admissions, t.billing, t.insurance_claims, t.emergency_visits,
                          t.patient_feedback.select("feedback_id", "overall_rating").distinct())


def run_executive_kpis(spark: SparkSession, root: str) -> DataFrame:
    return _kpis(spark, root)


def run_executive_findings(spark: SparkSession, root: str) -> DataFrame:
    return executive_findings(_kpis(spark, root))


PATIENT_360_SQL = f"""
WITH p AS (SELECT patient_id, {SQL_GENDER} AS gender,
                  CAST(FLOOR(datediff('day', {SQL_DOB}, DATE '2024-12-31') / 365.25) AS INTEGER) AS age,
                  insurance_plan_type, upper(substr(trim(address_state), 1, 1)) || lower(substr(trim(address_state), 2)) AS address_state
           FROM ({SQL_LATEST_PATIENT})),
a AS (SELECT patient_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE readmission_within_30d) AS r,
             AVG({sql_elapsed_days('admit_date', 'discharge_date')}) AS los, MAX(admit_date) AS last_adm
      FROM (SELECT DISTINCT * FROM admissions) GROUP BY 1),
ap AS (SELECT patient_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE appointment_status = 'No-Show') AS ns
       FROM (SELECT DISTINCT * FROM appointments) GROUP BY 1),
d AS (SELECT patient_id, COUNT(DISTINCT icd10_code) AS dd, COUNT(DISTINCT icd10_code) FILTER (WHERE chronic_flag) AS cc
      FROM (SELECT DISTINCT * FROM diagnoses) GROUP BY 1),
b AS (SELECT patient_id, SUM(gross_amount) AS tc, SUM(COALESCE(insurance_paid, 0) + COALESCE(patient_paid, 0)) AS tp
      FROM (SELECT DISTINCT * FROM billing) GROUP BY 1),
l AS (SELECT patient_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE critical_flag) AS c FROM lab_results GROUP BY 1)
SELECT p.patient_id, p.gender, p.age, p.insurance_plan_type, p.address_state, CAST(COALESCE(a.n, 0) AS BIGINT) AS total_admissions,
       CAST(COALESCE(a.r, 0) AS BIGINT) AS readmissions_30d, a.los AS avg_los, a.last_adm AS last_admission,
       CAST(COALESCE(ap.n, 0) AS BIGINT) AS total_appointments, CAST(COALESCE(ap.ns, 0) AS BIGINT) AS no_shows,
       CAST(COALESCE(d.dd, 0) AS BIGINT) AS distinct_diagnoses, CAST(COALESCE(d.cc, 0) AS BIGINT) AS chronic_conditions,
       CAST(b.tc AS DECIMAL(22,2)) AS total_charges, CAST(b.tp AS DECIMAL(23,2)) AS total_paid,
       CAST(COALESCE(l.n, 0) AS BIGINT) AS total_labs, CAST(COALESCE(l.c, 0) AS BIGINT) AS critical_labs
FROM p LEFT JOIN a ON p.patient_id = a.patient_id LEFT JOIN ap ON p.patient_id = ap.patient_id
LEFT JOIN d ON p.patient_id = d.patient_id LEFT JOIN b ON p.patient_id = b.patient_id LEFT JOIN l ON p.patient_id = l.patient_id
"""
