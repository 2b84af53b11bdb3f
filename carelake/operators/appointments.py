"""Appointment no-show analytics: by specialty, slot, demographics, lead time, patient segment and cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.common import DEFAULT_AS_OF, completed_years, dow_sunday0, pct, rdiv
from carelake.functions.sqltext import SQL_DOB, SQL_GENDER, SQL_LATEST_PATIENT, sql_completed_years, sql_pct, sql_rdiv
from carelake.operators.cleaning import current_patients
from carelake.sources.tables import Tables, once

NO_SHOW = "No-Show"


def _appts(appointments: DataFrame, *cols: str) -> DataFrame:
    return once(appointments, "appointments", "appointment_status", *cols)


def _no_show():
    return F.col("appointment_status") == NO_SHOW


def noshow_by_specialty(appointments: DataFrame, doctors: DataFrame | None = None, min_n: int = 50) -> DataFrame:
    """No-show and cancellation rates by doctor specialty, appointment type and visit type.

    ``doctors`` maps ``doctor_id`` to ``specialization``, whose spellings are
    folded to the most common one. Unlisted doctors fall under 'Unknown'.
    """
    a = _appts(appointments, "doctor_id", "appointment_type", "visit_type")
    if doctors is not None:
        folded = F.lower(F.trim("specialization"))
        usual = doctors.groupBy(folded.alias("folded")).agg(F.mode(F.trim("specialization"), True).alias("usual"))
        named = doctors.join(usual, folded == F.col("folded")).select("doctor_id", F.col("usual").alias("specialization"))
        a = a.join(named.dropDuplicates(["doctor_id"]), "doctor_id", "left")
    else:
        a = a.withColumn("specialization", F.lit(None).cast("string"))
    g = a.groupBy(F.coalesce(F.col("specialization"), F.lit("Unknown")).alias("specialization"), "appointment_type",
                  "visit_type").agg(
        F.count(F.lit(1)).alias("total_appointments"),
        F.count_if(_no_show()).alias("no_shows"),
        F.count_if(F.col("appointment_status") == "Cancelled").alias("cancellations"),
    ).where(F.col("total_appointments") >= min_n)
    return g.select("*", pct("no_shows", "total_appointments").alias("no_show_rate_pct"),
                    pct("cancellations", "total_appointments").alias("cancellation_rate_pct"))


DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def noshow_by_slot(appointments: DataFrame) -> DataFrame:
    """No-show rate by weekday (Sunday 0) and time-of-day slot."""
    a = _appts(appointments, "appointment_date", "appointment_time")
    t = F.col("appointment_time")
    slot = (
        F.when(t < "09:00", "Early Morning (before 9am)").when(t < "12:00", "Morning (9am-12pm)")
        .when(t < "14:00", "Lunch (12pm-2pm)").when(t < "17:00", "Afternoon (2pm-5pm)").otherwise("Evening (after 5pm)")
    )
    g = a.groupBy(dow_sunday0("appointment_date").alias("dow_num"), slot.alias("time_slot")).agg(
        F.count(F.lit(1)).alias("total_appointments"), F.count_if(_no_show()).alias("no_shows"))
    names = F.array(*[F.lit(d) for d in DAY_NAMES])
    return g.select(F.element_at(names, F.col("dow_num") + 1).alias("day_of_week"), "dow_num", "time_slot",
                    "total_appointments", "no_shows", pct("no_shows", "total_appointments").alias("no_show_rate_pct"))


NOSHOW_BY_SLOT_SQL = f"""
WITH a AS (SELECT DISTINCT * FROM appointments),
g AS (SELECT CAST(dayofweek(appointment_date) AS INTEGER) AS dow_num,
             CASE WHEN appointment_time < '09:00' THEN 'Early Morning (before 9am)'
                  WHEN appointment_time < '12:00' THEN 'Morning (9am-12pm)'
                  WHEN appointment_time < '14:00' THEN 'Lunch (12pm-2pm)'
                  WHEN appointment_time < '17:00' THEN 'Afternoon (2pm-5pm)' ELSE 'Evening (after 5pm)' END AS time_slot,
             COUNT(*) AS n, COUNT(*) FILTER (WHERE appointment_status = 'No-Show') AS ns
      FROM a GROUP BY 1, 2)
SELECT dayname(DATE '2023-01-01' + dow_num) AS day_of_week, dow_num, time_slot, CAST(n AS BIGINT) AS total_appointments,
       CAST(ns AS BIGINT) AS no_shows, {sql_pct('ns', 'n')} AS no_show_rate_pct
FROM g
"""


def noshow_by_demographics(appointments: DataFrame, patients: DataFrame, as_of=DEFAULT_AS_OF, min_n: int = 20,
                           k: int = 30) -> DataFrame:
    """No-show rate by age group, gender and plan; appointments are summed per patient before the join."""
    a = _appts(appointments, "patient_id")
    per = a.groupBy("patient_id").agg(F.count(F.lit(1)).alias("n"), F.count_if(_no_show()).alias("ns"))
    p = current_patients(patients, as_of, ["gender", "dob", "insurance_plan_type"])
    age = completed_years(F.col("dob"), as_of)
    group = (F.when(age < 18, "Under 18").when(age < 35, "18-34").when(age < 50, "35-49").when(age < 65, "50-64")
             .otherwise("65+"))
    g = per.join(p, "patient_id").groupBy(group.alias("age_group"), "gender", "insurance_plan_type").agg(
        F.sum("n").cast("bigint").alias("total_appointments"), F.sum("ns").alias("ns")
    ).where(F.col("total_appointments") >= min_n)
    out = g.select("age_group", "gender", "insurance_plan_type", "total_appointments",
                   pct("ns", "total_appointments").alias("no_show_rate_pct"))
    return out.orderBy(F.col("no_show_rate_pct").desc_nulls_last(),
                       *[F.col(c).asc_nulls_last() for c in ["age_group", "gender", "insurance_plan_type"]]).limit(k)


NOSHOW_BY_DEMOGRAPHICS_SQL = f"""
WITH p AS (SELECT patient_id, {SQL_GENDER} AS gender, insurance_plan_type, {SQL_DOB} AS dob FROM ({SQL_LATEST_PATIENT})),
a AS (SELECT DISTINCT * FROM appointments),
j AS (SELECT CASE WHEN {sql_completed_years('p.dob', '2024-12-31')} < 18 THEN 'Under 18'
                  WHEN {sql_completed_years('p.dob', '2024-12-31')} < 35 THEN '18-34'
                  WHEN {sql_completed_years('p.dob', '2024-12-31')} < 50 THEN '35-49'
                  WHEN {sql_completed_years('p.dob', '2024-12-31')} < 65 THEN '50-64' ELSE '65+' END AS age_group,
             p.gender, p.insurance_plan_type, a.appointment_status
      FROM a JOIN p ON a.patient_id = p.patient_id),
g AS (SELECT age_group, gender, insurance_plan_type, COUNT(*) AS n,
             COUNT(*) FILTER (WHERE appointment_status = 'No-Show') AS ns FROM j GROUP BY ALL HAVING COUNT(*) >= 20)
SELECT age_group, gender, insurance_plan_type, CAST(n AS BIGINT) AS total_appointments, {sql_pct('ns', 'n')} AS no_show_rate_pct
FROM g ORDER BY no_show_rate_pct DESC NULLS LAST, age_group NULLS LAST, gender NULLS LAST, insurance_plan_type NULLS LAST
LIMIT 30
"""

LEAD_BUCKETS = ["Same day", "1-3 days", "4-7 days", "8-14 days", "15-30 days", "30+ days"]


def noshow_by_lead_time(appointments: DataFrame) -> DataFrame:
    """No-show rate by days between booking and appointment."""
    a = _appts(appointments, "appointment_date", "created_at")
    lead = F.datediff(F.col("appointment_date"), F.to_date("created_at"))
    order = (F.when(lead.isNull(), 6).when(lead == 0, 1).when(lead <= 3, 2).when(lead <= 7, 3).when(lead <= 14, 4)
             .when(lead <= 30, 5).otherwise(6))
    g = a.groupBy(order.alias("bucket_order")).agg(F.count(F.lit(1)).alias("appointments"),
                                                    F.count_if(_no_show()).alias("ns"))
    labels = F.array(*[F.lit(x) for x in LEAD_BUCKETS])
    return g.select(F.col("bucket_order").cast("int"), F.element_at(labels, F.col("bucket_order")).alias(
        "lead_time_bucket"), "appointments", pct("ns", "appointments").alias("no_show_rate_pct"))


NOSHOW_BY_LEAD_TIME_SQL = f"""
WITH a AS (SELECT DISTINCT *, appointment_date - CAST(created_at AS DATE) AS lead FROM appointments),
g AS (SELECT CASE WHEN lead IS NULL THEN 6 WHEN lead = 0 THEN 1 WHEN lead <= 3 THEN 2 WHEN lead <= 7 THEN 3
                  WHEN lead <= 14 THEN 4 WHEN lead <= 30 THEN 5 ELSE 6 END AS o, COUNT(*) AS n,
             COUNT(*) FILTER (WHERE appointment_status = 'No-Show') AS ns FROM a GROUP BY 1)
SELECT CAST(o AS INTEGER) AS bucket_order,
       ['Same day', '1-3 days', '4-7 days', '8-14 days', '15-30 days', '30+ days'][o] AS lead_time_bucket,
       CAST(n AS BIGINT) AS appointments, {sql_pct('ns', 'n')} AS no_show_rate_pct
FROM g
"""


def noshow_segments(appointments: DataFrame, min_appointments: int = 3) -> DataFrame:
    """Patients with at least three appointments, segmented by their rounded personal no-show rate."""
    a = _appts(appointments, "patient_id")
    per = a.groupBy("patient_id").agg(F.count(F.lit(1)).alias("n"), F.count_if(_no_show()).alias("ns")).where(
        F.col("n") >= min_appointments)
    rate = pct("ns", "n")
    seg = (F.when(rate == 0, "Never No-Show").when(rate < 20, "Low Risk (<20%)").when(rate < 50, "Medium Risk (20-50%)")
           .when(rate < 75, "High Risk (50-75%)").otherwise("Very High Risk (75%+)"))
    g = per.select(seg.alias("risk_segment"), "n", "ns", rate.cast("decimal(10,2)").alias("rate")).groupBy(
        "risk_segment").agg(F.count(F.lit(1)).alias("patient_count"), F.sum("n").alias("sn"), F.sum("ns").alias("sns"),
                            F.sum("rate").alias("srate"))
    return g.select("risk_segment", "patient_count", rdiv("sn", "patient_count", 1).alias("avg_appointments"),
                    rdiv("sns", "patient_count", 1).alias("avg_no_shows"),
                    rdiv("srate", "patient_count", 2).alias("avg_no_show_rate"))


NOSHOW_SEGMENTS_SQL = f"""
WITH a AS (SELECT DISTINCT * FROM appointments),
p AS (SELECT patient_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE appointment_status = 'No-Show') AS ns FROM a
      GROUP BY 1 HAVING COUNT(*) >= 3),
r AS (SELECT *, {sql_pct('ns', 'n')} AS rate FROM p),
s AS (SELECT CASE WHEN rate = 0 THEN 'Never No-Show' WHEN rate < 20 THEN 'Low Risk (<20%)'
                  WHEN rate < 50 THEN 'Medium Risk (20-50%)' WHEN rate < 75 THEN 'High Risk (50-75%)'
                  ELSE 'Very High Risk (75%+)' END AS seg, n, ns, CAST(rate AS DECIMAL(10,2)) AS rate FROM r),
g AS (SELECT seg, COUNT(*) AS pc, SUM(n) AS sn, SUM(ns) AS sns, SUM(rate) AS sr FROM s GROUP BY 1)
SELECT seg AS risk_segment, CAST(pc AS BIGINT) AS patient_count, {sql_rdiv('sn', 'pc', 1)} AS avg_appointments,
       {sql_rdiv('sns', 'pc', 1)} AS avg_no_shows, {sql_rdiv('sr', 'pc', 2)} AS avg_no_show_rate
FROM g
"""


def noshow_cost(appointments: DataFrame, slot_value: float = 185.0) -> DataFrame:
    """Yearly no-shows with lost copays (no-shows x mean copay) and lost slot revenue."""
    a = _appts(appointments, "appointment_date", "copay_amount")
    g = a.groupBy(F.year("appointment_date").alias("year")).agg(
        F.count_if(_no_show()).alias("no_show_count"), F.sum("copay_amount").alias("cs"),
        F.count("copay_amount").alias("cn"))
    return g.select(F.col("year").cast("int"), "no_show_count",
                    rdiv(F.col("no_show_count") * F.col("cs"), F.col("cn"), 2).alias("estimated_copay_lost"),
                    F.round(F.col("no_show_count") * F.lit(slot_value), 2).alias("estimated_revenue_impact"))


NOSHOW_COST_SQL = f"""
WITH g AS (SELECT CAST(year(appointment_date) AS INTEGER) AS year,
                  COUNT(*) FILTER (WHERE appointment_status = 'No-Show') AS ns, SUM(copay_amount) AS cs,
                  COUNT(copay_amount) AS cn FROM (SELECT DISTINCT * FROM appointments) GROUP BY 1)
SELECT year, CAST(ns AS BIGINT) AS no_show_count, {sql_rdiv('ns * cs', 'cn', 2)} AS estimated_copay_lost,
       ROUND(ns * 185.0, 2) AS estimated_revenue_impact
FROM g
"""


def run_noshow_by_specialty(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return noshow_by_specialty(t.appointments, t.doctors)


def run_noshow_by_slot(spark: SparkSession, root: str) -> DataFrame:
    return noshow_by_slot(Tables(spark, root).appointments)


def run_noshow_by_demographics(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return noshow_by_demographics(t.appointments, t.patients)


def run_noshow_by_lead_time(spark: SparkSession, root: str) -> DataFrame:
    return noshow_by_lead_time(Tables(spark, root).appointments)


def run_noshow_segments(spark: SparkSession, root: str) -> DataFrame:
    return noshow_segments(Tables(spark, root).appointments)


def run_noshow_cost(spark: SparkSession, root: str) -> DataFrame:
    return noshow_cost(Tables(spark, root).appointments)
