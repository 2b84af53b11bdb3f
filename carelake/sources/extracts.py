"""Raw extracts with declared column types: Parquet or CSV, one file or a folder of batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructType

from carelake.functions.common import parse_iso_date
from carelake.session import use_utc

SCHEMAS = {
    "patients": """patient_id string, first_name string, last_name string, gender string, dob date, ethnicity string, race string,
        blood_group string, marital_status string, address_city string, address_state string, address_zip string,
        address_country string, hospital_id string, insurance_provider string, insurance_plan_type string,
        registration_date date, deceased_flag boolean, deceased_date date, consent_research boolean,
        consent_marketing boolean, gdpr_erasure_flag boolean, updated_at timestamp""",
    "admissions": """admission_id string, patient_id string, hospital_id string, attending_doctor_id string, admit_date timestamp,
        discharge_date timestamp, ward string, admission_type string, admission_source string, discharge_status string,
        drg_code string, drg_description string, icu_hours int, surgery_performed boolean, readmission_flag boolean,
        readmission_within_30d boolean, readmission_within_90d boolean, expected_los_days int, actual_cost decimal(12,2),
        insurance_approved_cost decimal(12,2), updated_at timestamp""",
    "emergency_visits": """visit_id string, patient_id string, hospital_id string, arrival_datetime timestamp, arrival_mode string,
        triage_datetime timestamp, triage_level int, chief_complaint string, wait_time_minutes int, door_to_doc_minutes int,
        disposition string, discharge_datetime timestamp, admitted_flag boolean, left_without_seen boolean,
        left_without_treatment boolean, return_within_72h boolean, pain_score_arrival int""",
    "insurance_claims": """claim_id string, patient_id string, admission_id string, hospital_id string, insurance_provider string,
        insurance_plan_type string, claim_type string, primary_icd10 string, service_date_from date, service_date_to date,
        submission_date date, claim_amount decimal(12,2), approved_amount decimal(12,2), denied_amount decimal(12,2),
        patient_responsibility decimal(12,2), claim_status string, denial_reason string, denial_code string,
        appeal_flag boolean, appeal_outcome string, adjudication_date date, fraud_flag boolean, audited_flag boolean""",
    "billing": """invoice_id string, patient_id string, admission_id string, claim_id string, hospital_id string, service_type string,
        service_date date, billing_date date, quantity decimal(10,2), gross_amount decimal(12,2),
        insurance_adjustment decimal(12,2), contractual_adjustment decimal(12,2), insurance_paid decimal(12,2),
        patient_paid decimal(12,2), amount_due decimal(12,2), payment_method string, payment_status string, due_date date,
        paid_date date, bad_debt_flag boolean, charity_care_flag boolean""",
    "patient_feedback": """feedback_id string, patient_id string, admission_id string, hospital_id string, doctor_id string,
        survey_type string, survey_date date, overall_rating int, likelihood_recommend int, doctor_communication int,
        nurse_communication int, staff_responsiveness int, pain_management int, medication_communication int,
        discharge_information int, hospital_cleanliness int, hospital_quietness int, comments string, sentiment_score double""",
    "bed_utilization": """bed_id string, hospital_id string, ward string, room_number string, bed_number string, bed_type string,
        is_isolation_room boolean, patient_id string, occupancy_status string, occupancy_start timestamp,
        occupancy_end timestamp, cleaning_start timestamp, cleaning_end timestamp, last_updated timestamp""",
}

#: What a column holds when an extract does not have it; all others are null then.
DEFAULTS = {
    "patients": {"address_country": "USA", "deceased_flag": False, "consent_research": False, "consent_marketing": False,
                 "gdpr_erasure_flag": False},
    "admissions": {"surgery_performed": False, "readmission_flag": False, "readmission_within_30d": False,
                   "readmission_within_90d": False},
    "emergency_visits": {"admitted_flag": False, "left_without_seen": False, "left_without_treatment": False,
                         "return_within_72h": False},
    "insurance_claims": {"appeal_flag": False, "fraud_flag": False, "audited_flag": False},
    "billing": {"quantity": 1, "insurance_adjustment": 0, "contractual_adjustment": 0, "insurance_paid": 0, "patient_paid": 0,
                "bad_debt_flag": False, "charity_care_flag": False},
    "bed_utilization": {"is_isolation_room": False},
}


def _found(spark: SparkSession, pattern: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    return bool(path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path))


def read_extract(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The rows of ``table`` as delivered: ``<table>.parquet``, ``<table>.csv``, or batches of either in ``<table>/``.

    Parquet batches may differ in their columns. CSV files have a header, the same in all batches, and are read as text;
    a field with nothing in it is null, one with empty quotes an empty text.
    """
    base = f"{root.rstrip('/')}/{table}"
    if _found(spark, f"{base}.parquet") or _found(spark, f"{base}/*.parquet"):
        path = f"{base}.parquet" if _found(spark, f"{base}.parquet") else base
        return spark.read.option("mergeSchema", True).parquet(path)
    if _found(spark, f"{base}.csv") or _found(spark, f"{base}/*.csv"):
        path = f"{base}.csv" if _found(spark, f"{base}.csv") else base
        return spark.read.options(header=True, escape='"', nullValue="\0").csv(path)
    raise FileNotFoundError(f"no Parquet or CSV extract of {table} under {root}")


def typed(raw: DataFrame, schema: str, defaults: dict | None = None) -> DataFrame:
    """``raw`` with the columns and types of ``schema``, in its order.

    Values that cannot be read as their type become null; a date given as text counts only if it is exactly a valid
    ``yyyy-MM-dd``. Columns that ``raw`` lacks hold their default; columns that are not declared are left out.
    """
    def column(field) -> Column:
        if field.name not in raw.columns:
            value = F.lit((defaults or {}).get(field.name))
        elif isinstance(field.dataType, DateType) and isinstance(raw.schema[field.name].dataType, StringType):
            value = parse_iso_date(field.name)
        else:
            return F.col(field.name).try_cast(field.dataType).alias(field.name)
        return value.cast(field.dataType).alias(field.name)

    return raw.select(*map(column, StructType.fromDDL(schema)))


def load_extract(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The typed rows of one extract; rows that are delivered several times load once."""
    use_utc(spark)
    return typed(read_extract(spark, root, table).distinct(), SCHEMAS[table], DEFAULTS.get(table))
