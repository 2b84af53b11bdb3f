"""Loads the warehouse's star schema: six dimensions, four facts that point at them, and a control report.

A key is a digest of the member's own id, so it stays the same in every load and facts need no lookup of numbers.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.common import latest_patients
from carelake.session import input_dir
from carelake.sources.tables import Tables

UNKNOWN = "unknown"  # key of the member that stands for values which are null or not in a dimension

INSURANCE = ("insurance_provider", "insurance_plan_type")

# Source table, its id, and the columns that point at each dimension.
FACTS = {
    "fact_admissions": ("admissions", "admission_id", {
        "patients": ["patient_id"], "hospital": ["hospital_id"], "doctors": ["attending_doctor_id"], "date": ["admit_date"]}),
    "fact_lab_results": ("lab_results", "result_id", {
        "patients": ["patient_id"], "hospital": ["hospital_id"], "date": ["collection_datetime"]}),
    "fact_claims": ("insurance_claims", "claim_id", {
        "patients": ["patient_id"], "hospital": ["hospital_id"], "insurance": INSURANCE, "diagnoses": ["primary_icd10"],
        "date": ["submission_date"]}),
    "fact_billing": ("billing", "invoice_id", {
        "patients": ["patient_id"], "hospital": ["hospital_id"], "date": ["billing_date"]}),
}


def member_key(*values: Column) -> Column:
    """Digest of a member's id; null for a single value that is null, while in a pair null is a value."""
    digest = F.md5(F.to_json(F.struct(*[v.cast("string").alias(f"part{i}") for i, v in enumerate(values)])))
    return digest if len(values) > 1 else F.when(values[0].isNotNull(), digest)


def dimensions(t: Tables) -> dict[str, tuple[DataFrame, tuple[str, ...]]]:
    """The members of each dimension without the unknown one, and the columns that identify them."""
    days = reduce(DataFrame.union, [t.get(table).select(F.to_date(*links["date"]).alias("day")) for table, _, links in FACTS.values()])
    calendar = days.agg(F.min("day").alias("first"), F.max("day").alias("last")).select(
        F.explode(F.sequence("first", "last")).alias("day"))
    codes = t.diagnoses.groupBy("icd10_code").agg(F.min("disease_name").alias("disease_name"),
                                                  F.min("disease_category").alias("disease_category"))
    return {
        "patients": (latest_patients(t.patients, *t.patients.columns), ("patient_id",)),
        "hospital": (t.hospitals.dropDuplicates(["hospital_id"]), ("hospital_id",)),
        "doctors": (t.doctors.dropDuplicates(["doctor_id"]), ("doctor_id",)),
        "insurance": (t.insurance_claims.select(*INSURANCE).distinct(), INSURANCE),
        "diagnoses": (codes, ("icd10_code",)),
        "date": (calendar.select("day", F.year("day").alias("year"), F.month("day").alias("month"), F.weekday("day").alias("weekday")),
                 ("day",)),
    }


def load_star(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Writes the ten tables to ``<target>/<table>`` and returns ``table_name, rows_written, unknown_patients,
    unknown_hospitals``, counted in what was written."""
    t, keys, reports = Tables(spark, root), {}, []

    def write(name: str, rows: DataFrame, *unknown: Column) -> DataFrame:
        rows.write.parquet(f"{target}/{name}")
        stored = spark.read.parquet(f"{target}/{name}")
        counts = unknown or [F.lit(None).cast("long")] * 2
        reports.append(stored.agg(F.count("*").alias("rows_written"), counts[0].alias("unknown_patients"), counts[1].alias(
            "unknown_hospitals")).select(F.lit(name).alias("table_name"), "*"))
        return stored

    for name, (members, by) in dimensions(t).items():
        key = f"{name}_key"
        missing = spark.range(1).select(F.lit(UNKNOWN).alias(key))
        rows = members.select(member_key(*[F.col(c) for c in by]).alias(key), "*").unionByName(missing, allowMissingColumns=True)
        keys[name] = write(f"dim_{name}", rows).select(key)
    for name, (table, record, links) in FACTS.items():
        rows = t.get(table).dropDuplicates([record])
        for dimension, columns in links.items():
            key = f"{dimension}_key"
            value = [F.to_date(*columns)] if dimension == "date" else [F.col(c) for c in columns]
            known = keys[dimension].withColumnRenamed(key, "known")
            rows = rows.withColumn(key, member_key(*value)).join(known, F.col(key) == F.col("known"), "left").withColumn(
                key, F.coalesce("known", F.lit(UNKNOWN))).drop("known")
        write(name, rows, *[F.count_if(F.col(f"{d}_key") == UNKNOWN) for d in ("patients", "hospital")])
    return reduce(DataFrame.unionByName, reports)


def run_star_schema_load(spark: SparkSession, root: str) -> DataFrame:
    """Loads into a new folder named after the time; earlier loads stay."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return load_star(spark, root, f"{input_dir(spark, 'star', root)}/{stamp}")


STAR_SCHEMA_LOAD_SQL = """
WITH days AS (SELECT admit_date::DATE AS d FROM admissions UNION ALL SELECT collection_datetime::DATE FROM lab_results
              UNION ALL SELECT submission_date FROM insurance_claims UNION ALL SELECT billing_date FROM billing),
f AS (SELECT DISTINCT 'fact_admissions' AS table_name, admission_id AS id, patient_id, hospital_id FROM admissions
      UNION ALL SELECT DISTINCT 'fact_lab_results', result_id, patient_id, hospital_id FROM lab_results
      UNION ALL SELECT DISTINCT 'fact_claims', claim_id, patient_id, hospital_id FROM insurance_claims
      UNION ALL SELECT DISTINCT 'fact_billing', invoice_id, patient_id, hospital_id FROM billing)
SELECT table_name, COUNT(*) AS rows_written,
       COUNT(*) FILTER (WHERE patient_id IS NULL OR patient_id NOT IN (SELECT patient_id FROM patients)) AS unknown_patients,
       COUNT(*) FILTER (WHERE hospital_id IS NULL OR hospital_id NOT IN (SELECT hospital_id FROM hospitals)) AS unknown_hospitals
FROM f GROUP BY table_name
UNION ALL SELECT 'dim_patients', COUNT(DISTINCT patient_id) + 1, NULL, NULL FROM patients
UNION ALL SELECT 'dim_hospital', COUNT(DISTINCT hospital_id) + 1, NULL, NULL FROM hospitals
UNION ALL SELECT 'dim_doctors', COUNT(DISTINCT doctor_id) + 1, NULL, NULL FROM doctors
UNION ALL SELECT 'dim_insurance', COUNT(*) + 1, NULL, NULL FROM (SELECT DISTINCT insurance_provider, insurance_plan_type FROM insurance_claims)
UNION ALL SELECT 'dim_diagnoses', COUNT(DISTINCT icd10_code) + 1, NULL, NULL FROM diagnoses
UNION ALL SELECT 'dim_date', MAX(d) - MIN(d) + 2, NULL, NULL FROM days
"""
