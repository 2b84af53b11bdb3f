"""Privacy and governance transforms: keyed pseudonyms, field encryption, de-identification,
k-anonymity, erasure, role-based views and the access audit trail.

These are data transforms; they do not by themselves make a system compliant.
Keys are always supplied by the caller or by the ``spark.carelake.privacy.key``
setting; no key is built into the code.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.common import DEFAULT_AS_OF, ts_lit
from carelake.operators.cleaning import current_patients
from carelake.session import input_dir, work_dir
from carelake.sources.tables import Tables, once

KEY_SETTING = "spark.carelake.privacy.key"


def session_key(spark: SparkSession) -> str:
    """The configured privacy key. Pseudonyms and stored ciphertext depend on it, so it is never made up here."""
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        raise ValueError(f"set {KEY_SETTING} to the privacy key")
    return key


# ---------------------------------------------------------------- pseudonyms (HMAC-SHA-256)

def _hmac_pads(key: str):
    block = 64
    k = key.encode("utf-8")
    if len(k) > block:
        k = hashlib.sha256(k).digest()
    k = k.ljust(block, b"\x00")
    return bytes(b ^ 0x36 for b in k), bytes(b ^ 0x5C for b in k)


def hmac_hex16(c, key: str):
    """First 16 lower-case hex digits of HMAC-SHA-256(key, UTF-8 value), as two nested ``sha2`` calls."""
    if not key:
        raise ValueError("a pseudonymisation key is required")
    ipad, opad = _hmac_pads(key)
    value = F.encode(c, "UTF-8")
    inner = F.unhex(F.sha2(F.concat(F.lit(ipad), value), 256))
    outer = F.sha2(F.concat(F.lit(opad), inner), 256)
    return F.substring(outer, 1, 16)


def pseudonym(c, key: str):
    """Keyed pseudonym; null and empty values pass through unchanged."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isNull() | (col == ""), col).otherwise(hmac_hex16(col, key))


def pseudonymize(df: DataFrame, cols, key: str) -> DataFrame:
    """Replace the listed columns by keyed pseudonyms; one output row per input row."""
    cols = list(cols)
    return df.select(*[pseudonym(c, key).alias(c) if c in cols else F.col(c) for c in df.columns])


# ---------------------------------------------------------------- field encryption (AES-GCM)

DECRYPT_ROLES = ("physician", "nurse", "billing_staff")


def _aes_key(key: str) -> bytes:
    if not key:
        raise ValueError("an encryption key is required")
    return hashlib.sha256(key.encode("utf-8")).digest()


def encrypt_columns(df: DataFrame, cols, key: str) -> DataFrame:
    """Authenticated encryption (AES-256-GCM, random IV per value) of the listed columns, as base64 text."""
    k = F.lit(_aes_key(key))
    cols = list(cols)
    return df.select(*[F.when(F.col(c).isNull(), F.lit(None).cast("string")).otherwise(
        F.base64(F.aes_encrypt(F.col(c).cast("string"), k, F.lit("GCM")))).alias(c) if c in cols else F.col(c)
        for c in df.columns])


def decrypt_columns(df: DataFrame, cols, key: str, role: str) -> DataFrame:
    """Decrypt for physician, nurse and billing roles; other roles get nulls. A wrong key raises."""
    cols = list(cols)
    if role not in DECRYPT_ROLES:
        return df.select(*[F.lit(None).cast("string").alias(c) if c in cols else F.col(c) for c in df.columns])
    k = F.lit(_aes_key(key))
    return df.select(*[F.aes_decrypt(F.unbase64(F.col(c)), k, F.lit("GCM")).cast("string").alias(c)
                       if c in cols else F.col(c) for c in df.columns])


# ---------------------------------------------------------------- de-identification

def _age_decade(age):
    lo = (F.floor(age / 10) * 10).cast("int")
    return (F.when(age.isNull() | (age < 0), F.lit(None)).when(age >= 90, "90+")
            .otherwise(F.concat(lo.cast("string"), F.lit("-"), (lo + 9).cast("string"))))


def deidentify(patients: DataFrame, key: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Safe-harbour style view of the current patient rows."""
    p = current_patients(patients, as_of)
    return p.select(
        pseudonym("patient_id", key).alias("patient_pseudo_id"), pseudonym("first_name", key).alias("first_name"),
        pseudonym("last_name", key).alias("last_name"), "gender", F.year("dob").alias("birth_year"),
        _age_decade(F.col("age")).alias("age_group"), F.substring("address_zip", 1, 3).alias("zip_3"),
        "address_state", "ethnicity", "race", "insurance_plan_type",
    )


def k_anonymity(df: DataFrame, quasi=("age_group", "gender", "zip_3"), k: int = 5) -> DataFrame:
    """Group sizes over the quasi-identifiers (null is a value): smallest group, violations, verdict."""
    g = df.groupBy(*quasi).agg(F.count(F.lit(1)).alias("n"))
    return g.agg(F.min("n").alias("min_group_size"), F.count_if(F.col("n") < k).alias("violated_groups"),
                 F.count(F.lit(1)).alias("total_groups")).select(
        F.lit(k).cast("int").alias("k_requested"), "min_group_size", "violated_groups", "total_groups",
        F.coalesce(F.col("min_group_size") >= k, F.lit(False)).alias("satisfied"))


# ---------------------------------------------------------------- erasure

ERASE_COLUMNS = ["first_name", "last_name", "address_city", "address_zip"]


def erase_subjects(patients: DataFrame, requests: DataFrame) -> DataFrame:
    """Blank identifying fields of requested patients, keeping every row and version."""
    req = requests.select(F.col("patient_id").alias("_rid")).where(F.col("_rid").isNotNull()).distinct()
    j = patients.join(req, patients["patient_id"] == req["_rid"], "left")
    hit = F.col("_rid").isNotNull()
    out = []
    for c in patients.columns:
        if c in ERASE_COLUMNS:
            out.append(F.when(hit, F.lit("ERASED")).otherwise(F.col(c)).alias(c))
        elif c == "dob":
            out.append(F.when(hit, F.lit(None).cast(patients.schema["dob"].dataType)).otherwise(F.col(c)).alias(c))
        elif c == "gdpr_erasure_flag":
            out.append(F.when(hit, F.lit(True)).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)


def erasure_audit(requests: DataFrame, patients: DataFrame, actor: str = "privacy_officer") -> DataFrame:
    """One DELETE audit record per erased patient (requested ids that name a row)."""
    hit = requests.select("patient_id").distinct().join(patients.select("patient_id").distinct(), "patient_id")
    return audit_records(hit.select(F.lit(actor).alias("user_id"), F.lit("privacy_officer").alias("user_role"),
                                    "patient_id", F.lit("patients").alias("resource"), F.lit("DELETE").alias("action"),
                                    F.current_timestamp().alias("event_time"),
                                    F.lit("right to erasure").alias("purpose")))


def record_erasures(audit: DataFrame, path: str) -> None:
    """Append the records of patients that the log does not hold yet, so a rerun adds none."""
    try:
        logged = audit.sparkSession.read.parquet(path).select("patient_id")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        audit = audit.join(logged, "patient_id", "left_anti").select(audit.columns)
    audit.write.mode("append").parquet(path)


# ---------------------------------------------------------------- role-based access

ROLE_TABLES = {
    "physician": ["patients", "diagnoses", "lab_results", "admissions", "clinical_notes", "imaging_records"],
    "nurse": ["patients", "admissions", "lab_results", "bed_utilization", "vitals_feed"],
    "analyst": ["patients", "admissions", "diagnoses", "lab_results", "billing", "insurance_claims", "appointments",
                "emergency_visits"],
    "data_engineer": ["*"],
    "executive": ["billing", "insurance_claims", "bed_utilization", "patient_feedback", "staff_schedule"],
    "researcher": ["patients", "diagnoses", "lab_results", "admissions"],
    "billing_staff": ["billing", "insurance_claims", "patients"],
}
IDENTIFIED_ROLES = ("physician", "nurse")
BILLING_PATIENT_COLUMNS = ["patient_id", "first_name", "last_name", "dob", "insurance_provider"]


def allowed(role: str, table: str) -> bool:
    tables = ROLE_TABLES.get(role)
    return bool(tables) and ("*" in tables or table in tables)


def view_for_role(df: DataFrame, table: str, role: str, key: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The rows a role may see of a table; refused pairs give no rows."""
    if not allowed(role, table):
        return df.limit(0)
    if role in IDENTIFIED_ROLES:
        return df
    if role == "billing_staff":
        return df.select(*BILLING_PATIENT_COLUMNS) if table == "patients" else df
    if table == "patients":
        return deidentify(df, key, as_of).withColumnRenamed("patient_pseudo_id", "patient_id")
    if "patient_id" in df.columns:
        return df.withColumn("patient_id", pseudonym("patient_id", key))
    return df


def read_audit_record(spark: SparkSession, user: str, role: str, table: str) -> DataFrame:
    """The audit record of one read request, refused or not."""
    action = "READ" if allowed(role, table) else "REFUSED"
    return audit_records(spark.range(1).select(F.lit(user).alias("user_id"), F.lit(role).alias("user_role"),
                                               F.lit(None).cast("string").alias("patient_id"), F.lit(table).alias("resource"),
                                               F.lit(action).alias("action"), F.current_timestamp().alias("event_time"),
                                               F.lit("role view").alias("purpose")))


# ---------------------------------------------------------------- audit log

AUDIT_RETENTION_DAYS = 2555


def audit_records(events: DataFrame) -> DataFrame:
    """Access records: a 16-digit hash of the access and an expiry 2,555 days after the event."""
    text = F.concat_ws("|", F.col("user_id"), F.col("user_role"), F.coalesce(F.col("patient_id"), F.lit("")),
                       F.col("resource"), F.col("action"), F.col("event_time").cast("string"))
    return events.select(
        F.substring(F.sha2(text, 256), 1, 16).alias("query_hash"), "user_id", "user_role", "patient_id", "resource",
        "action", "event_time", "purpose",
        (F.col("event_time") + F.make_dt_interval(F.lit(AUDIT_RETENTION_DAYS))).alias("retention_expires"))


def note_access_events(notes: DataFrame) -> DataFrame:
    """Clinical-note authorship as record accesses: the author read and wrote the patient's chart."""
    n = once(notes, "clinical_notes", "doctor_id", "patient_id", "note_datetime", "note_type")
    return n.select(F.col("doctor_id").alias("user_id"), F.lit("physician").alias("user_role"), "patient_id",
                    F.lit("clinical_notes").alias("resource"), F.lit("WRITE").alias("action"),
                    F.col("note_datetime").alias("event_time"), F.col("note_type").alias("purpose"))


def audit_trail(log: DataFrame, patient_id: str) -> DataFrame:
    return log.where(F.col("patient_id") == patient_id).orderBy("event_time")


def audit_anomalies(log: DataFrame, as_of=DEFAULT_AS_OF, max_patients: int = 100) -> DataFrame:
    """Bulk access (over ``max_patients`` distinct patients in the hour to ``as_of``) and after-hours access, plus totals."""
    end = ts_lit(as_of)
    recent = log.where((F.col("event_time") > end - F.expr("INTERVAL 1 HOUR")) & (F.col("event_time") <= end))
    bulk = (recent.select("user_id", "patient_id").distinct().groupBy("user_id").agg(F.count("patient_id").alias("n"))
            .where(F.col("n") > max_patients)
            .select(F.lit("bulk_access").alias("anomaly_type"), "user_id", F.col("n").alias("events")))
    h = F.hour("event_time")
    after = (log.where((h >= 19) | (h < 6)).groupBy("user_id").agg(F.count(F.lit(1)).alias("events"))
             .select(F.lit("after_hours").alias("anomaly_type"), "user_id", "events"))
    anomalies = bulk.unionByName(after)
    n_anom = anomalies.agg(F.coalesce(F.sum("events"), F.lit(0))).scalar()
    totals = log.agg(F.count(F.lit(1)).alias("events")).select(
        F.lit("total_events").alias("anomaly_type"), F.lit(None).cast("string").alias("user_id"), "events").unionByName(
        log.sparkSession.range(1).select(F.lit("total_anomalous_events").alias("anomaly_type"),
                                         F.lit(None).cast("string").alias("user_id"), n_anom.cast("bigint").alias("events")))
    return anomalies.unionByName(totals)


# ---------------------------------------------------------------- jobs

PSEUDONYM_COLUMNS = ["first_name", "last_name"]
ENCRYPTED_COLUMNS = ["first_name", "last_name", "dob", "address_zip"]


def run_pseudonymize_patients(spark: SparkSession, root: str) -> DataFrame:
    p = Tables(spark, root).patients
    return pseudonymize(p, PSEUDONYM_COLUMNS, session_key(spark)).select("patient_id", "first_name", "last_name",
                                                                           "updated_at")


def run_encrypt_patient_fields(spark: SparkSession, root: str, role: str = "physician") -> DataFrame:
    """Encrypt, store, read back and decrypt the identifier columns for ``role``."""
    key = session_key(spark)
    p = Tables(spark, root).patients.select("patient_id", *ENCRYPTED_COLUMNS)
    path = input_dir(spark, "encrypted_patients", root)
    encrypt_columns(p, ENCRYPTED_COLUMNS, key).write.mode("overwrite").parquet(path)
    return decrypt_columns(spark.read.parquet(path), ENCRYPTED_COLUMNS, key, role)


def run_deidentify_patients(spark: SparkSession, root: str) -> DataFrame:
    return deidentify(Tables(spark, root).patients, session_key(spark))


def run_k_anonymity_report(spark: SparkSession, root: str) -> DataFrame:
    return k_anonymity(deidentify(Tables(spark, root).patients, session_key(spark)))


def run_erase_subjects(spark: SparkSession, root: str) -> DataFrame:
    """Erase the patients who have asked for it (rows flagged for erasure) and log each erasure."""
    p = Tables(spark, root).patients
    requests = p.where(F.coalesce(F.col("gdpr_erasure_flag"), F.lit(False))).select("patient_id").distinct()
    base = input_dir(spark, "erasure", root)
    erase_subjects(p, requests).write.mode("overwrite").parquet(base + "/patients")
    record_erasures(erasure_audit(requests, p), base + "/audit")
    return spark.read.parquet(base + "/patients").select("patient_id", "first_name", "last_name", "dob", "address_city",
                                                         "address_zip", "gdpr_erasure_flag", "updated_at")


def run_role_based_view(spark: SparkSession, root: str, role: str = "analyst", table: str = "patients",
                        user: str = "analyst_01") -> DataFrame:
    key = session_key(spark)
    base = work_dir(spark, "access_audit")
    read_audit_record(spark, user, role, table).write.mode("append").parquet(base)
    return view_for_role(Tables(spark, root).get(table), table, role, key)


def run_audit_access_log(spark: SparkSession, root: str) -> DataFrame:
    return audit_records(note_access_events(Tables(spark, root).clinical_notes))


def run_audit_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return audit_anomalies(audit_records(note_access_events(Tables(spark, root).clinical_notes)))
