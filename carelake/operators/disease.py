"""Disease prevalence, growth, burden, co-occurrence, geography, seasonality and surveillance.

Distinct-patient counts are computed in two aggregation steps (first to
``(group, patient)``, then to the group), which keeps partial aggregation
map-side and spreads a hot group over many reducers. Whole-population
denominators are scalar subqueries, never cross joins.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carelake.functions.common import (
    DEFAULT_AS_OF,
    as_date,
    completed_years,
    count_true,
    date_lit,
    elapsed_days,
    fold_status,
    is_discharged,
    pct,
    rdiv,
    week_start,
)
from carelake.functions.sqltext import SQL_DOB, SQL_GENDER, SQL_LATEST_PATIENT, sql_completed_years, sql_pct, sql_rdiv
from carelake.operators.cleaning import current_patients
from carelake.sources.tables import Tables, once


def _primary(diagnoses: DataFrame, *cols: str) -> DataFrame:
    return once(diagnoses, "diagnoses", "diagnosis_type", *cols).where(F.col("diagnosis_type") == "Primary")


# ---------------------------------------------------------------- prevalence

def disease_prevalence(diagnoses: DataFrame, patients: DataFrame, first_year: int = 2019, last_year: int = 2024) -> DataFrame:
    """Yearly primary-diagnosis counts per disease and prevalence among all registered patients."""
    d = _primary(diagnoses, "patient_id", "diagnosis_date", "disease_category", "disease_name").where(
        (F.col("diagnosis_date") >= F.lit(_dt.date(first_year, 1, 1)))
        & (F.col("diagnosis_date") < F.lit(_dt.date(last_year + 1, 1, 1)))
    )
    keys = [F.year("diagnosis_date").alias("year"), "disease_category", "disease_name"]
    per_patient = d.groupBy(*keys, "patient_id").agg(F.count(F.lit(1)).alias("dx"))
    g = per_patient.groupBy("year", "disease_category", "disease_name").agg(
        F.count(F.lit(1)).alias("unique_patients"), F.sum("dx").cast("bigint").alias("total_diagnoses")
    )
    registered = patients.select("patient_id").where(F.col("patient_id").isNotNull()).distinct().agg(
        F.count(F.lit(1))
    ).scalar()
    return g.select("year", "disease_category", "disease_name", "unique_patients", "total_diagnoses",
                    pct(F.col("unique_patients"), registered).alias("prevalence_rate_pct"))


DISEASE_PREVALENCE_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM diagnoses WHERE diagnosis_type = 'Primary'
           AND year(diagnosis_date) BETWEEN 2019 AND 2024),
t AS (SELECT COUNT(DISTINCT patient_id) AS n FROM patients),
g AS (SELECT CAST(year(diagnosis_date) AS INTEGER) AS year, disease_category, disease_name,
             COUNT(DISTINCT patient_id) AS up, COUNT(DISTINCT diagnosis_id) AS td FROM d GROUP BY ALL)
SELECT year, disease_category, disease_name, CAST(up AS BIGINT) AS unique_patients, CAST(td AS BIGINT) AS total_diagnoses,
       {sql_pct('up', 't.n')} AS prevalence_rate_pct
FROM g, t
"""


# ---------------------------------------------------------------- growth

def disease_growth(diagnoses: DataFrame, years=(2022, 2023, 2024), k: int = 10) -> DataFrame:
    """Diseases whose distinct primary-diagnosis patients grew fastest over three years."""
    y1, y2, y3 = years
    d = _primary(diagnoses, "patient_id", "diagnosis_date", "disease_name").where(
        (F.col("diagnosis_date") >= F.lit(_dt.date(min(years), 1, 1)))
        & (F.col("diagnosis_date") < F.lit(_dt.date(max(years) + 1, 1, 1)))
    ).withColumn("year", F.year("diagnosis_date")).where(F.col("year").isin(*years))
    per = d.select("disease_name", "year", "patient_id").distinct().groupBy("disease_name").pivot("year", list(years)).agg(
        F.count(F.lit(1))
    )
    c1, c2, c3 = (F.col(str(y)) for y in years)
    g = per.where(c1.isNotNull() & c3.isNotNull()).select(
        "disease_name", c1.cast("bigint").alias("cnt_y1"), c2.cast("bigint").alias("cnt_y2"),
        c3.cast("bigint").alias("cnt_y3"),
    )
    out = g.select(
        "*",
        rdiv(F.col("cnt_y2") - F.col("cnt_y1"), F.col("cnt_y1"), 1, 100).alias("growth_y1_y2_pct"),
        rdiv(F.col("cnt_y3") - F.col("cnt_y2"), F.col("cnt_y2"), 1, 100).alias("growth_y2_y3_pct"),
        rdiv(F.col("cnt_y3") - F.col("cnt_y1"), F.col("cnt_y1"), 1, 100).alias("total_growth_pct"),
    )
    return out.orderBy(F.col("growth_y2_y3_pct").desc_nulls_last(), F.col("disease_name").asc_nulls_last()).limit(k)


DISEASE_GROWTH_SQL = f"""
WITH d AS (SELECT DISTINCT disease_name, year(diagnosis_date) AS y, patient_id
           FROM (SELECT DISTINCT * FROM diagnoses) WHERE diagnosis_type = 'Primary' AND year(diagnosis_date) IN (2022, 2023, 2024)),
g AS (SELECT disease_name, COUNT(*) FILTER (WHERE y = 2022) AS c1, COUNT(*) FILTER (WHERE y = 2023) AS c2,
             COUNT(*) FILTER (WHERE y = 2024) AS c3 FROM d GROUP BY disease_name),
h AS (SELECT disease_name, CAST(c1 AS BIGINT) AS cnt_y1, CAST(NULLIF(c2, 0) AS BIGINT) AS cnt_y2, CAST(c3 AS BIGINT) AS cnt_y3
      FROM g WHERE c1 > 0 AND c3 > 0)
SELECT *, {sql_rdiv('cnt_y2 - cnt_y1', 'cnt_y1', 1, 100)} AS growth_y1_y2_pct,
          {sql_rdiv('cnt_y3 - cnt_y2', 'cnt_y2', 1, 100)} AS growth_y2_y3_pct,
          {sql_rdiv('cnt_y3 - cnt_y1', 'cnt_y1', 1, 100)} AS total_growth_pct
FROM h ORDER BY growth_y2_y3_pct DESC NULLS LAST, disease_name LIMIT 10
"""


# ---------------------------------------------------------------- burden

SEVERITY_SCORE = {"Mild": 1, "Moderate": 2, "Severe": 3, "Critical": 4}


def _severity_score():
    expr = None
    for name, score in SEVERITY_SCORE.items():
        expr = F.when(F.col("severity") == name, score) if expr is None else expr.when(F.col("severity") == name, score)
    return expr


def disease_burden(diagnoses: DataFrame, patients: DataFrame, as_of=DEFAULT_AS_OF, min_patients: int = 10,
                   k: int = 50) -> DataFrame:
    """Chronic disease burden by ethnicity, gender and age group: affected patients and mean severity."""
    d = once(diagnoses, "diagnoses", "patient_id", "disease_name", "severity", "chronic_flag").where(
        F.coalesce(F.col("chronic_flag"), F.lit(False))
    )
    per_patient = d.groupBy("patient_id", "disease_name").agg(
        F.sum(_severity_score()).alias("sev_sum"), F.count(_severity_score()).alias("sev_n")
    )
    p = current_patients(patients, as_of, ["ethnicity", "gender", "dob"])
    age = completed_years(F.col("dob"), as_of)
    group = F.when(age < 35, "Under 35").when(age < 50, "35-49").when(age < 65, "50-64").otherwise("65+")
    g = (
        per_patient.join(p, "patient_id")
        .groupBy("ethnicity", "gender", group.alias("age_group"), "disease_name")
        .agg(F.count(F.lit(1)).alias("affected_patients"), F.sum("sev_sum").alias("s"), F.sum("sev_n").alias("n"))
        .where(F.col("affected_patients") >= min_patients)
    )
    out = g.select("ethnicity", "gender", "age_group", "disease_name", "affected_patients",
                   rdiv("s", "n", 2).alias("avg_severity_score"))
    return out.orderBy(F.col("affected_patients").desc(), *[F.col(c).asc_nulls_last() for c in
                                                             ["ethnicity", "gender", "age_group", "disease_name"]]).limit(k)


DISEASE_BURDEN_SQL = f"""
WITH p AS (SELECT patient_id, ethnicity, {SQL_GENDER} AS gender, {SQL_DOB} AS dob FROM ({SQL_LATEST_PATIENT})),
d AS (SELECT DISTINCT * FROM diagnoses WHERE chronic_flag),
j AS (
  SELECT p.ethnicity, p.gender,
         CASE WHEN {sql_completed_years('p.dob', '2024-12-31')} < 35 THEN 'Under 35'
              WHEN {sql_completed_years('p.dob', '2024-12-31')} < 50 THEN '35-49'
              WHEN {sql_completed_years('p.dob', '2024-12-31')} < 65 THEN '50-64' ELSE '65+' END AS age_group,
         d.disease_name, d.patient_id,
         CASE d.severity WHEN 'Mild' THEN 1 WHEN 'Moderate' THEN 2 WHEN 'Severe' THEN 3 WHEN 'Critical' THEN 4 END AS s
  FROM d JOIN p ON d.patient_id = p.patient_id
), g AS (
  SELECT ethnicity, gender, age_group, disease_name, COUNT(DISTINCT patient_id) AS ap, SUM(s) AS ss, COUNT(s) AS sn
  FROM j GROUP BY ALL HAVING COUNT(DISTINCT patient_id) >= 10
)
SELECT ethnicity, gender, age_group, disease_name, CAST(ap AS BIGINT) AS affected_patients,
       {sql_rdiv('ss', 'sn', 2)} AS avg_severity_score
FROM g ORDER BY ap DESC, ethnicity NULLS LAST, gender NULLS LAST, age_group NULLS LAST, disease_name NULLS LAST LIMIT 50
"""


# ---------------------------------------------------------------- co-occurrence

def disease_cooccurrence(diagnoses: DataFrame, k: int = 20) -> DataFrame:
    """Most common pairs of active chronic diseases held by the same patient.

    The self-join runs on distinct (patient, disease) rows, so a patient
    contributes at most one row per disease however many diagnoses they
    have; the pairs per patient are bounded by the disease vocabulary.
    """
    d = (
        once(diagnoses, "diagnoses", "patient_id", "disease_name", "chronic_flag", "status")
        .where(F.coalesce(F.col("chronic_flag"), F.lit(False)) & F.col("status").isin("Active", "Chronic"))
        .select("patient_id", "disease_name").distinct()
    )
    a, b = d.alias("a"), d.alias("b")
    pairs = a.join(b, (F.col("a.patient_id") == F.col("b.patient_id")) & (F.col("a.disease_name") < F.col("b.disease_name")))
    g = pairs.groupBy(F.col("a.disease_name").alias("disease_1"), F.col("b.disease_name").alias("disease_2")).agg(
        F.count(F.lit(1)).alias("co_occurrence_count")
    )
    ranked = g.select("*", F.rank().over(Window.orderBy(F.col("co_occurrence_count").desc())).cast("int").alias(
        "rank_by_frequency"))
    return ranked.orderBy(F.col("co_occurrence_count").desc(), "disease_1", "disease_2").limit(k)


DISEASE_COOCCURRENCE_SQL = """
WITH d AS (SELECT DISTINCT patient_id, disease_name FROM diagnoses WHERE chronic_flag AND status IN ('Active', 'Chronic')),
g AS (SELECT a.disease_name AS disease_1, b.disease_name AS disease_2, COUNT(*) AS c
      FROM d a JOIN d b ON a.patient_id = b.patient_id AND a.disease_name < b.disease_name GROUP BY 1, 2)
SELECT disease_1, disease_2, CAST(c AS BIGINT) AS co_occurrence_count,
       CAST(RANK() OVER (ORDER BY c DESC) AS INTEGER) AS rank_by_frequency
FROM g ORDER BY c DESC, disease_1, disease_2 LIMIT 20
"""


# ---------------------------------------------------------------- hotspots

HOTSPOT_DISEASES = ["Essential Hypertension", "Type 2 Diabetes Mellitus", "Heart Failure, Unspecified", "COPD with Exacerbation"]


def disease_hotspots(diagnoses: DataFrame, patients: DataFrame, diseases=HOTSPOT_DISEASES) -> DataFrame:
    """Chronic patients per state for key diseases, and their share of the state's registered patients."""
    p = current_patients(patients, cols=["address_state"])
    d = (
        once(diagnoses, "diagnoses", "patient_id", "disease_name", "chronic_flag")
        .where(F.coalesce(F.col("chronic_flag"), F.lit(False)) & F.col("disease_name").isin(*diseases))
        .select("patient_id", "disease_name").distinct()
    )
    g = d.join(p, "patient_id").groupBy("address_state", "disease_name").agg(F.count(F.lit(1)).alias("patient_count"))
    per_state = p.groupBy("address_state").agg(F.count(F.lit(1)).alias("registered"))
    j = g.join(per_state, g["address_state"].eqNullSafe(per_state["address_state"])).select(
        g["address_state"], "disease_name", "patient_count", "registered"
    )
    return j.select("address_state", "disease_name", "patient_count",
                    pct("patient_count", "registered").alias("state_prevalence_pct"))


# ---------------------------------------------------------------- seasonality

SEASONAL_DISEASES = ["Pneumonia", "COVID-19", "Severe Persistent Asthma", "COPD with Exacerbation", "Major Depressive Disorder"]
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July", "August", "September", "October",
               "November", "December"]


def disease_seasonality(diagnoses: DataFrame, year: int = 2024, diseases=SEASONAL_DISEASES) -> DataFrame:
    """Monthly diagnosis counts of seasonal diseases in one year and each month's share of the year."""
    d = once(diagnoses, "diagnoses", "disease_name", "diagnosis_date").where(
        F.col("disease_name").isin(*diseases)
        & (F.col("diagnosis_date") >= F.lit(_dt.date(year, 1, 1)))
        & (F.col("diagnosis_date") < F.lit(_dt.date(year + 1, 1, 1)))
    )
    g = d.groupBy("disease_name", F.month("diagnosis_date").alias("month")).agg(
        F.count(F.lit(1)).alias("diagnoses_count"))
    total = F.sum("diagnoses_count").over(Window.partitionBy("disease_name"))
    names = F.array(*[F.lit(m) for m in MONTH_NAMES])
    return g.select("disease_name", F.col("month").cast("int"), F.element_at(names, F.col("month")).alias("month_name"),
                    "diagnoses_count", pct(F.col("diagnoses_count"), total).alias("pct_of_annual"))


DISEASE_SEASONALITY_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM diagnoses WHERE year(diagnosis_date) = 2024 AND disease_name IN
           ('Pneumonia', 'COVID-19', 'Severe Persistent Asthma', 'COPD with Exacerbation', 'Major Depressive Disorder')),
g AS (SELECT disease_name, CAST(month(diagnosis_date) AS INTEGER) AS month, COUNT(*) AS c FROM d GROUP BY 1, 2)
SELECT disease_name, month, monthname(make_date(2024, month, 1)) AS month_name, CAST(c AS BIGINT) AS diagnoses_count,
       {sql_pct('c', 'SUM(c) OVER (PARTITION BY disease_name)')} AS pct_of_annual
FROM g
"""


# ---------------------------------------------------------------- surveillance

def disease_surveillance(diagnoses: DataFrame, as_of=DEFAULT_AS_OF, k: int = 20) -> DataFrame:
    """This week's cases per disease, the change from last week and the critical share, from one aggregate."""
    day = as_date(as_of)
    monday = day - _dt.timedelta(days=day.weekday())
    prev = monday - _dt.timedelta(days=7)
    d = once(diagnoses, "diagnoses", "disease_name", "disease_category", "diagnosis_date", "severity").where(
        (F.col("diagnosis_date") >= F.lit(prev)) & (F.col("diagnosis_date") <= F.lit(day))
    )
    this_week = F.col("diagnosis_date") >= F.lit(monday)
    g = d.groupBy("disease_name", "disease_category").agg(
        F.count_if(this_week).alias("new_cases_this_week"),
        F.count_if(~this_week).alias("prev"),
        F.count_if(this_week & (F.col("severity") == "Critical")).alias("crit"),
    ).where(F.col("new_cases_this_week") > 0)
    out = g.select("disease_name", "disease_category", "new_cases_this_week",
                   (F.col("new_cases_this_week") - F.col("prev")).alias("wow_change"),
                   pct("crit", "new_cases_this_week", 1).alias("critical_rate_pct"))
    return out.orderBy(F.col("new_cases_this_week").desc(), F.col("disease_name").asc_nulls_last(),
                       F.col("disease_category").asc_nulls_last()).limit(k)


DISEASE_SURVEILLANCE_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM diagnoses WHERE diagnosis_date BETWEEN DATE '2024-12-23' AND DATE '2024-12-31'),
g AS (SELECT disease_name, disease_category, COUNT(*) FILTER (WHERE diagnosis_date >= DATE '2024-12-30') AS n,
             COUNT(*) FILTER (WHERE diagnosis_date < DATE '2024-12-30') AS p,
             COUNT(*) FILTER (WHERE diagnosis_date >= DATE '2024-12-30' AND severity = 'Critical') AS c
      FROM d GROUP BY 1, 2 HAVING n > 0)
SELECT disease_name, disease_category, CAST(n AS BIGINT) AS new_cases_this_week, CAST(n - p AS BIGINT) AS wow_change,
       {sql_pct('c', 'n', 1)} AS critical_rate_pct
FROM g ORDER BY n DESC, disease_name NULLS LAST, disease_category NULLS LAST LIMIT 20
"""


# ---------------------------------------------------------------- population health

DRG_CONDITIONS = {"871": "Sepsis", "291": "Heart failure", "194": "Pneumonia", "470": "Joint replacement",
                  "392": "GI disorders", "683": "Renal failure"}


def population_health(admissions: DataFrame, drg_map=DRG_CONDITIONS) -> DataFrame:
    """Admissions mapped from DRG to conditions: cases, mortality and stay, plus weekly case counts."""
    a = once(admissions, "admissions", "drg_code", "discharge_status", "admit_date", "discharge_date")
    cond = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for kv in drg_map.items() for x in kv]), F.col("drg_code")),
                      F.lit("Other")) if drg_map else F.lit("Other")
    a = a.select(cond.alias("condition"), fold_status("discharge_status").alias("status"), "admit_date",
                 elapsed_days("admit_date", "discharge_date").alias("los"))
    summary = a.groupBy("condition").agg(
        F.count(F.lit(1)).alias("cases"),
        pct(F.count_if(F.col("status") == "Expired"), F.count(F.lit(1)), None).alias("critical_rate_pct"),
        F.avg("los").alias("avg_los"),
    ).select("condition", F.lit(None).cast("date").alias("week"), "cases", "critical_rate_pct", "avg_los")
    weekly = a.groupBy("condition", week_start("admit_date").alias("week")).agg(F.count(F.lit(1)).alias("cases")).select(
        "condition", "week", "cases", F.lit(None).cast("double").alias("critical_rate_pct"),
        F.lit(None).cast("double").alias("avg_los"))
    return summary.unionByName(weekly)


# ---------------------------------------------------------------- jobs

def run_disease_prevalence(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return disease_prevalence(t.diagnoses, t.patients)


def run_disease_growth(spark: SparkSession, root: str) -> DataFrame:
    return disease_growth(Tables(spark, root).diagnoses)


def run_disease_burden(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return disease_burden(t.diagnoses, t.patients)


def run_disease_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    return disease_cooccurrence(Tables(spark, root).diagnoses)


def run_disease_hotspots(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return disease_hotspots(t.diagnoses, t.patients)


def run_disease_seasonality(spark: SparkSession, root: str) -> DataFrame:
    return disease_seasonality(Tables(spark, root).diagnoses)


def run_disease_surveillance(spark: SparkSession, root: str) -> DataFrame:
    return disease_surveillance(Tables(spark, root).diagnoses)


def run_population_health(spark: SparkSession, root: str) -> DataFrame:
    return population_health(Tables(spark, root).admissions)


POPULATION_HEALTH_SQL = """
WITH a AS (
  SELECT DISTINCT admission_id,
         CASE drg_code WHEN '871' THEN 'Sepsis' WHEN '291' THEN 'Heart failure' WHEN '194' THEN 'Pneumonia'
                       WHEN '470' THEN 'Joint replacement' WHEN '392' THEN 'GI disorders' WHEN '683' THEN 'Renal failure'
                       ELSE 'Other' END AS condition,
         CASE WHEN discharge_status IN ('Expired', 'Dead', 'Deceased') THEN 1 ELSE 0 END AS dead, admit_date,
         FLOOR((epoch_us(discharge_date) - epoch_us(admit_date)) / 86400000000.0) AS los
  FROM admissions)
SELECT condition, CAST(NULL AS DATE) AS week, CAST(COUNT(*) AS BIGINT) AS cases, SUM(dead) * 100.0 / COUNT(*) AS critical_rate_pct,
       AVG(los) AS avg_los FROM a GROUP BY condition
UNION ALL
SELECT condition, CAST(date_trunc('week', admit_date) AS DATE), CAST(COUNT(*) AS BIGINT), NULL, NULL FROM a GROUP BY 1, 2
"""

DISEASE_HOTSPOTS_SQL = f"""
WITH p AS (SELECT patient_id, upper(substr(trim(address_state), 1, 1)) || lower(substr(trim(address_state), 2)) AS st
           FROM ({SQL_LATEST_PATIENT})),
d AS (SELECT DISTINCT patient_id, disease_name FROM diagnoses WHERE chronic_flag AND disease_name IN
      ('Essential Hypertension', 'Type 2 Diabetes Mellitus', 'Heart Failure, Unspecified', 'COPD with Exacerbation')),
g AS (SELECT p.st, d.disease_name, COUNT(*) AS n FROM d JOIN p ON d.patient_id = p.patient_id GROUP BY 1, 2),
r AS (SELECT st, COUNT(*) AS reg FROM p GROUP BY 1)
SELECT g.st AS address_state, disease_name, CAST(n AS BIGINT) AS patient_count, {sql_pct('n', 'reg')} AS state_prevalence_pct
FROM g JOIN r ON g.st IS NOT DISTINCT FROM r.st
"""
