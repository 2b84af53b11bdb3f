"""Row-level cleaning of the raw tables and lab-result flags.

These are the transforms of the nightly load: every function keeps one output
row per input row and only adds or rewrites columns, so they are narrow
projections that stay inside one whole-stage-codegen stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.common import (
    DEFAULT_AS_OF,
    clean_gender,
    clean_state,
    date_lit,
    elapsed_days,
    elapsed_hours,
    fold_status,
    latest_patients,
    rdiv,
    ts_lit,
)
from carelake.session import input_dir
from carelake.sources.tables import Tables

ETL_VERSION = "1.0"

PATIENT_COLUMNS = [
    "patient_id", "first_name", "last_name", "gender", "dob", "age", "age_valid_flag", "ethnicity", "race",
    "blood_group", "marital_status", "address_city", "address_state", "address_zip", "hospital_id",
    "insurance_provider", "insurance_plan_type", "registration_date", "deceased_flag", "deceased_date",
    "consent_research", "gdpr_erasure_flag", "updated_at", "first_name_masked", "etl_version", "etl_processed_at",
]


def _iso_date(c: str):
    return F.when(F.col(c).rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(F.col(c), "yyyy-MM-dd"))


def patient_attributes(patients: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Cleaned patient columns without load metadata (usable on raw rows or latest versions)."""
    dob = _iso_date("dob")
    erased = F.coalesce(F.col("gdpr_erasure_flag"), F.lit(False))
    first = F.when(erased, F.lit("ERASED")).otherwise(F.col("first_name"))
    age = F.floor(F.datediff(date_lit(as_of), dob) / F.lit(365.25)).cast("int")
    return patients.select(
        "patient_id",
        first.alias("first_name"),
        F.when(erased, F.lit("ERASED")).otherwise(F.col("last_name")).alias("last_name"),
        clean_gender("gender").alias("gender"),
        dob.alias("dob"),
        age.alias("age"),
        F.when(age.isNull(), F.lit(None).cast("boolean")).otherwise(age.between(0, 120)).alias("age_valid_flag"),
        "ethnicity", "race",
        F.upper(F.trim(F.col("blood_group"))).alias("blood_group"),
        "marital_status", "address_city",
        clean_state("address_state").alias("address_state"),
        "address_zip", "hospital_id", "insurance_provider", "insurance_plan_type",
        _iso_date("registration_date").alias("registration_date"),
        "deceased_flag", "deceased_date", "consent_research", "gdpr_erasure_flag", "updated_at",
        F.when(first.isNull(), F.lit(None)).otherwise(F.concat(F.substring(first, 1, 1), F.lit("***"))).alias(
            "first_name_masked"
        ),
    )


def clean_patients(patients: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Standardised patient rows: gender codes, ISO dates, age, cased blood group and state, erased names."""
    return patient_attributes(patients, as_of).select(
        "*", F.lit(ETL_VERSION).alias("etl_version"), F.current_timestamp().alias("etl_processed_at")
    )


def current_patients(patients: DataFrame, as_of=DEFAULT_AS_OF, cols=None) -> DataFrame:
    """Latest version of each patient (greatest ``updated_at``), cleaned."""
    raw_cols = [
        "first_name", "last_name", "gender", "dob", "ethnicity", "race", "blood_group", "marital_status",
        "address_city", "address_state", "address_zip", "hospital_id", "insurance_provider", "insurance_plan_type",
        "registration_date", "deceased_flag", "deceased_date", "consent_research", "gdpr_erasure_flag", "updated_at",
    ]
    latest = latest_patients(patients, *raw_cols)
    out = patient_attributes(latest, as_of)
    return out.select("patient_id", *cols) if cols else out


def patient_load_report(cleaned: DataFrame) -> DataFrame:
    """One-row quality report of a patient load, in one aggregate."""
    agg = cleaned.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(F.col("patient_id").isNull()).alias("null_patient_id"),
        F.count_if(~F.coalesce(F.col("age_valid_flag"), F.lit(False))).alias("invalid_age"),
        F.count_if(F.col("dob").isNull()).alias("null_dob"),
        F.count_if(~F.coalesce(F.col("gender").isin("M", "F", "O"), F.lit(False))).alias("invalid_gender"),
    )
    return agg.select(
        "*",
        rdiv(F.col("total_records") - F.col("null_patient_id") - F.col("invalid_age"), F.col("total_records"), 2, 100)
        .alias("quality_score"),
    )


def clean_admissions(admissions: DataFrame) -> DataFrame:
    """Stay lengths (elapsed and calendar), long-stay flag and folded discharge statuses; other columns pass."""
    calendar = F.datediff(F.to_date("discharge_date"), F.to_date("admit_date"))
    cols = []
    for name in admissions.columns:
        if name == "discharge_status":
            cols.append(fold_status("discharge_status").alias(name))
        else:
            cols.append(F.col(name))
    return admissions.select(
        *cols,
        elapsed_days("admit_date", "discharge_date").alias("length_of_stay"),
        calendar.alias("calendar_days"),
        (calendar > 30).alias("long_stay_flag"),
        F.current_timestamp().alias("etl_processed_at"),
    )


def clean_labs(labs: DataFrame) -> DataFrame:
    """Turnaround hours (2 places, half up) and the first matching data-quality flag."""
    micros = F.unix_micros("resulted_datetime") - F.unix_micros("collection_datetime")
    tat = rdiv(micros, F.lit(3_600_000_000), 2)
    flag = (
        F.when(F.col("result_numeric") < 0, "NEGATIVE_VALUE")
        .when(F.col("result_numeric") > 100000, "IMPLAUSIBLE_HIGH")
        .when(tat > 168, "DELAYED_RESULT")
        .otherwise("OK")
    )
    return labs.select("*", tat.alias("tat_hours"), flag.alias("data_quality_flag"),
                       F.current_timestamp().alias("etl_processed_at"))


# Critical ranges per lab test, from the lab-code reference table: (test_name, critical_low, critical_high).
DEFAULT_CRITICAL_RANGES = [
    ("HbA1c", None, 14.0),
    ("Glucose", 40.0, 500.0),
    ("Creatinine", None, 10.0),
    ("BUN", None, 100.0),
    ("Calcium", 6.0, 13.5),
    ("Potassium", 2.5, 6.5),
    ("Sodium", 120.0, 160.0),
    ("CO2", None, None),
    ("ALT", None, 1000.0),
    ("AST", None, 1000.0),
    ("LDL Cholesterol", None, None),
    ("HDL Cholesterol", None, None),
    ("Total Cholesterol", None, None),
    ("INR", None, 5.0),
    ("WBC", 2.0, 30.0),
    ("Hemoglobin", 7.0, None),
    ("Platelets", 50.0, 1000.0),
    ("Troponin I", None, None),
    ("BNP", None, None),
    ("TSH", None, None),
]


def critical_ranges_frame(spark: SparkSession, ranges=None) -> DataFrame:
    return spark.createDataFrame(
        ranges or DEFAULT_CRITICAL_RANGES, "test_name string, critical_low double, critical_high double"
    )


def flag_lab_ranges(labs: DataFrame, ranges: DataFrame) -> DataFrame:
    """Flag each result against its own normal range and its test's critical range.

    The range table has one row per test, so it is tiny; the join is left to
    the optimizer, which broadcasts it by its measured size.
    """
    v = F.col("result_numeric")
    lo, hi = F.col("reference_range_low"), F.col("reference_range_high")
    clo, chi = F.col("critical_low"), F.col("critical_high")
    flag = (
        F.when(v.isNull(), F.lit(None))
        .when(clo.isNotNull() & (v < clo), "LL")
        .when(chi.isNotNull() & (v > chi), "HH")
        .when(lo.isNotNull() & (v < lo), "L")
        .when(hi.isNotNull() & (v > hi), "H")
        .otherwise("Normal")
    )
    joined = labs.join(ranges.dropDuplicates(["test_name"]), "test_name", "left")
    return joined.select(
        "result_id", "test_name", "result_numeric", flag.alias("computed_flag"),
        F.when(v.isNull(), F.lit(None).cast("boolean")).otherwise(flag.isin("LL", "HH")).alias("computed_critical"),
    )


# Named reasons for critical results, first match wins: (test_name, op, limit, reason).
CRITICAL_REASONS = [
    ("Potassium", ">", 6.5, "Critical Hyperkalemia"),
    ("Potassium", "<", 2.5, "Critical Hypokalemia"),
    ("Sodium", ">", 160, "Critical Hypernatremia"),
    ("Sodium", "<", 120, "Critical Hyponatremia"),
    ("Glucose", ">", 500, "Critical Hyperglycemia"),
    ("Glucose", "<", 40, "Critical Hypoglycemia"),
    ("Troponin I", ">", 2.0, "Elevated Troponin - STEMI Risk"),
    ("INR", ">", 5.0, "Critical Coagulopathy"),
    ("Hemoglobin", "<", 7.0, "Critical Anemia"),
    ("Platelets", "<", 50, "Critical Thrombocytopenia"),
]
DEFAULT_CRITICAL_REASON = "Other Critical Value"


def critical_lab_alerts(labs: DataFrame, as_of=DEFAULT_AS_OF, rules=CRITICAL_REASONS) -> DataFrame:
    """Final or preliminary critical results of the 24 hours up to ``as_of`` with a named reason."""
    end = ts_lit(as_of)
    v = F.col("result_numeric")
    reason = None
    for test, op, limit, text in rules:
        cond = (F.col("test_name") == test) & ((v > limit) if op == ">" else (v < limit))
        reason = F.when(cond, text) if reason is None else reason.when(cond, text)
    reason = reason.otherwise(DEFAULT_CRITICAL_REASON)
    kept = labs.where(
        F.coalesce(F.col("critical_flag"), F.lit(False))
        & F.col("result_status").isin("Final", "Preliminary")
        & (F.col("resulted_datetime") >= end - F.expr("INTERVAL 24 HOURS"))
        & (F.col("resulted_datetime") <= end)
    )
    return kept.select(
        "result_id", "patient_id", "hospital_id", "test_name", "result_numeric", "unit", "abnormal_flag",
        "collection_datetime", "resulted_datetime",
        ((F.unix_micros(end) - F.unix_micros("resulted_datetime")) / F.lit(3_600_000_000.0)).alias("hours_since_result"),
        reason.alias("critical_reason"),
    )


RETENTION_DEFAULTS = [
    ("admissions", "admission_id", "admit_date"),
    ("lab_results", "result_id", "collection_datetime"),
    ("clinical_notes", "note_id", "note_datetime"),
]


def retention_flags(frames: dict, as_of=DEFAULT_AS_OF, years: int = 7, specs=RETENTION_DEFAULTS) -> DataFrame:
    """Rows older than ``years`` x 365 days before ``as_of``, flagged for archival; one row per input row."""
    cutoff = ts_lit(as_of) - F.make_dt_interval(F.lit(years * 365))
    parts = []
    for table, id_col, date_col in specs:
        d = F.col(date_col).cast("timestamp")
        parts.append(
            frames[table].select(
                F.lit(table).alias("table_name"), F.col(id_col).alias("record_id"), d.alias("record_date"),
                F.when(d.isNull(), F.lit(None).cast("boolean")).otherwise(d < cutoff).alias("retention_expired"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- jobs

def processed(df: DataFrame, root: str, table: str) -> DataFrame:
    """Replace a table of the input's processed zone by ``df`` and read it back."""
    path = f"{input_dir(df.sparkSession, 'processed', root)}/{table}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def run_clean_patients(spark: SparkSession, root: str) -> DataFrame:
    """Clean the patients, store them in the processed zone with their load report, and return the stored rows."""
    cleaned = processed(clean_patients(Tables(spark, root).patients), root, "patients")
    processed(patient_load_report(cleaned), root, "_patient_load_report")
    return cleaned


def run_patient_load_report(spark: SparkSession, root: str) -> DataFrame:
    return patient_load_report(clean_patients(Tables(spark, root).patients))


def run_clean_admissions(spark: SparkSession, root: str) -> DataFrame:
    return processed(clean_admissions(Tables(spark, root).admissions), root, "admissions")


def run_clean_labs(spark: SparkSession, root: str) -> DataFrame:
    return processed(clean_labs(Tables(spark, root).lab_results), root, "lab_results")


def run_flag_lab_ranges(spark: SparkSession, root: str) -> DataFrame:
    return flag_lab_ranges(Tables(spark, root).lab_results, critical_ranges_frame(spark))


def run_critical_lab_alerts(spark: SparkSession, root: str) -> DataFrame:
    return critical_lab_alerts(Tables(spark, root).lab_results)


def run_retention_flags(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return retention_flags({name: t.get(name) for name, _, _ in RETENTION_DEFAULTS})


CRITICAL_LAB_ALERTS_SQL = """
SELECT result_id, patient_id, hospital_id, test_name, result_numeric, unit, abnormal_flag, collection_datetime,
       resulted_datetime, (epoch_us(TIMESTAMP '2024-12-31 00:00:00') - epoch_us(resulted_datetime)) / 3600000000.0
       AS hours_since_result,
       CASE WHEN test_name = 'Potassium' AND result_numeric > 6.5 THEN 'Critical Hyperkalemia'
            WHEN test_name = 'Potassium' AND result_numeric < 2.5 THEN 'Critical Hypokalemia'
            WHEN test_name = 'Sodium' AND result_numeric > 160 THEN 'Critical Hypernatremia'
            WHEN test_name = 'Sodium' AND result_numeric < 120 THEN 'Critical Hyponatremia'
            WHEN test_name = 'Glucose' AND result_numeric > 500 THEN 'Critical Hyperglycemia'
            WHEN test_name = 'Glucose' AND result_numeric < 40 THEN 'Critical Hypoglycemia'
            WHEN test_name = 'Troponin I' AND result_numeric > 2.0 THEN 'Elevated Troponin - STEMI Risk'
            WHEN test_name = 'INR' AND result_numeric > 5.0 THEN 'Critical Coagulopathy'
            WHEN test_name = 'Hemoglobin' AND result_numeric < 7.0 THEN 'Critical Anemia'
            WHEN test_name = 'Platelets' AND result_numeric < 50 THEN 'Critical Thrombocytopenia'
            ELSE 'Other Critical Value' END AS critical_reason
FROM lab_results
WHERE critical_flag AND result_status IN ('Final', 'Preliminary')
  AND resulted_datetime BETWEEN TIMESTAMP '2024-12-30 00:00:00' AND TIMESTAMP '2024-12-31 00:00:00'
"""


FLAG_LAB_RANGES_SQL = """
WITH r(test_name, lo, hi) AS (VALUES ('HbA1c', NULL, 14.0), ('Glucose', 40.0, 500.0), ('Creatinine', NULL, 10.0), ('BUN', NULL, 100.0), ('Calcium', 6.0, 13.5), ('Potassium', 2.5, 6.5), ('Sodium', 120.0, 160.0), ('CO2', NULL, NULL), ('ALT', NULL, 1000.0), ('AST', NULL, 1000.0), ('LDL Cholesterol', NULL, NULL), ('HDL Cholesterol', NULL, NULL), ('Total Cholesterol', NULL, NULL), ('INR', NULL, 5.0), ('WBC', 2.0, 30.0), ('Hemoglobin', 7.0, NULL), ('Platelets', 50.0, 1000.0), ('Troponin I', NULL, NULL), ('BNP', NULL, NULL), ('TSH', NULL, NULL))
SELECT result_id, l.test_name, result_numeric,
       CASE WHEN result_numeric IS NULL THEN NULL WHEN r.lo IS NOT NULL AND result_numeric < r.lo THEN 'LL'
            WHEN r.hi IS NOT NULL AND result_numeric > r.hi THEN 'HH'
            WHEN reference_range_low IS NOT NULL AND result_numeric < reference_range_low THEN 'L'
            WHEN reference_range_high IS NOT NULL AND result_numeric > reference_range_high THEN 'H' ELSE 'Normal' END
         AS computed_flag,
       CASE WHEN result_numeric IS NULL THEN NULL
            ELSE (r.lo IS NOT NULL AND result_numeric < r.lo) OR (r.hi IS NOT NULL AND result_numeric > r.hi) END
         AS computed_critical
FROM lab_results l LEFT JOIN r ON l.test_name = r.test_name
"""


PATIENT_LOAD_REPORT_SQL = """
WITH p AS (SELECT patient_id,
                  CASE WHEN regexp_full_match(dob, '\\d{4}-\\d{2}-\\d{2}') THEN TRY_CAST(dob AS DATE) END AS dob FROM patients),
a AS (SELECT patient_id, dob, CAST(FLOOR(datediff('day', dob, DATE '2024-12-31') / 365.25) AS INTEGER) AS age FROM p),
g AS (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE patient_id IS NULL) AS np,
             COUNT(*) FILTER (WHERE NOT COALESCE(age BETWEEN 0 AND 120, false)) AS ia, COUNT(*) FILTER (WHERE dob IS NULL) AS nd
      FROM a)
SELECT CAST(n AS BIGINT) AS total_records, CAST(np AS BIGINT) AS null_patient_id, CAST(ia AS BIGINT) AS invalid_age,
       CAST(nd AS BIGINT) AS null_dob, CAST(0 AS BIGINT) AS invalid_gender,
       CAST((((n - np - ia) * 20000 + n) // (2 * n)) AS DOUBLE) / 100 AS quality_score
FROM g
"""
