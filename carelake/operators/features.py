"""Model feature tables: one row per admission, patient, claim or study, built from per-key aggregates.

Each source table is reduced to the feature grain (per admission or per
patient) before the joins, so joins see one row per key on each side.
"""

from __future__ import annotations

from pyspark.ml.feature import StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carelake.functions.common import DEFAULT_AS_OF, count_true, date_lit, elapsed_days, elapsed_hours, fold_status, \
    fractional_years
from carelake.operators.cleaning import current_patients
from carelake.sources.tables import Tables, once
from carelake.streaming.vitals import bedside_critical, parse_vitals


def zero(c: str, typ: str = "int") -> Column:
    """A count or flag that is 0 when the joined side had no rows."""
    return F.coalesce(F.col(c), F.lit(0)).cast(typ).alias(c)


def _last_values(labs: DataFrame, key: str, tests: dict) -> DataFrame:
    """Last non-null result per test and key by collection time (ties by result id), plus the abnormal count."""
    aggs = []
    for test, name in tests.items():
        ok = (F.col("test_name") == test) & F.col("result_numeric").isNotNull()
        aggs.append(F.max_by(F.when(ok, F.col("result_numeric")),
                             F.when(ok, F.struct("collection_datetime", "result_id"))).alias(name))
    aggs.append(F.count_if(F.col("abnormal_flag").isNotNull() & (F.col("abnormal_flag") != "Normal"))
                .alias("abnormal_lab_count"))
    return labs.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)


def _code_flags(diagnoses: DataFrame, key: str, flags: dict) -> DataFrame:
    code = F.col("icd10_code")
    return diagnoses.where(F.col(key).isNotNull()).groupBy(key).agg(*[
        F.max(F.when(F.lit(False) if not prefixes else
                     F.greatest(*[code.startswith(p) for p in prefixes]) if len(prefixes) > 1 else code.startswith(prefixes[0]),
                     1).otherwise(0)).alias(name) for name, prefixes in flags.items()])


# ---------------------------------------------------------------- length of stay

def los_features(admissions: DataFrame) -> DataFrame:
    a = once(admissions, "admissions", "admit_date", "discharge_date", "admission_type", "ward", "icu_hours",
             "surgery_performed", "actual_cost", "drg_code").where(F.col("discharge_date").isNotNull())
    los = elapsed_hours("admit_date", "discharge_date") / 24.0
    return a.select("admission_id", "admission_type", "ward", "icu_hours", "surgery_performed",
                    F.col("actual_cost").cast("double").alias("actual_cost"), "drg_code",
                    F.least(F.greatest(los, F.lit(0.5)), F.lit(90.0)).alias("los_target"))


# ---------------------------------------------------------------- readmission

READMISSION_LABS = {"HbA1c": "lab_hba1c", "Creatinine": "lab_creatinine", "BUN": "lab_bun", "Sodium": "lab_sodium",
                    "Potassium": "lab_potassium", "Hemoglobin": "lab_hemoglobin", "WBC": "lab_wbc"}
READMISSION_FLAGS = {"has_diabetes": ["E11", "E10"], "has_hypertension": ["I10"], "has_heart_failure": ["I50"],
                     "has_ckd": ["N18"], "has_copd": ["J44"], "has_depression": ["F32", "F33"]}


def readmission_features(admissions: DataFrame, patients: DataFrame, diagnoses: DataFrame, labs: DataFrame,
                         as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per-discharge rows: demographics, stay, comorbidities, code flags, last labs, abnormal count, label."""
    a = once(admissions, "admissions", "patient_id", "discharge_status", "admit_date", "discharge_date",
             "admission_type", "admission_source", "ward", "icu_hours", "surgery_performed", "drg_code", "actual_cost",
             "readmission_within_30d")
    a = a.where(F.col("discharge_status").isNull() | (fold_status("discharge_status") != "Still Admitted"))
    p = current_patients(patients, as_of, ["dob", "gender", "ethnicity", "blood_group", "marital_status",
                                           "insurance_plan_type"])
    d = once(diagnoses, "diagnoses", "admission_id", "diagnosis_type", "icd10_code")
    comorb = d.where(F.col("admission_id").isNotNull() & F.col("diagnosis_type").isin("Secondary", "Comorbidity")).groupBy(
        "admission_id").agg(F.count_distinct("diagnosis_id").alias("comorbidity_count"))
    flags = _code_flags(d, "admission_id", READMISSION_FLAGS)
    lab = _last_values(labs, "admission_id", READMISSION_LABS)
    stay = F.coalesce(F.least(F.greatest(elapsed_days("admit_date", "discharge_date"), F.lit(0)), F.lit(365)), F.lit(0))
    j = a.join(p, "patient_id", "left").join(comorb, "admission_id", "left").join(flags, "admission_id", "left").join(
        lab, "admission_id", "left")
    return j.select(
        "admission_id", "patient_id", fractional_years(F.col("dob"), as_of).alias("age"), "gender", "ethnicity",
        "blood_group", "marital_status", "insurance_plan_type", "admission_type", "admission_source", "ward",
        "icu_hours", "surgery_performed", "drg_code", F.col("actual_cost").cast("double").alias("actual_cost"),
        stay.cast("int").alias("length_of_stay"), zero("comorbidity_count", "bigint"),
        *[zero(c) for c in READMISSION_FLAGS], *READMISSION_LABS.values(), zero("abnormal_lab_count", "bigint"),
        F.when(F.coalesce(F.col("readmission_within_30d"), F.lit(False)), 1).otherwise(0).alias("label"))


# ---------------------------------------------------------------- ICU

VITAL_STATS = [("heart_rate", "hr"), ("blood_pressure_sys", "sbp"), ("blood_pressure_dia", "dbp"),
               ("mean_arterial_pressure", "map"), ("spo2", "spo2"), ("respiration_rate", "rr"), ("temperature", "temp")]


def icu_features(feed: DataFrame, admissions: DataFrame) -> DataFrame:
    """Per-patient vital-sign statistics and alarm counts, labelled by any in-hospital death."""
    msgs = feed.select("msg_key", "msg_value", "msg_partition", "msg_offset", "msg_timestamp")
    unique = msgs.groupBy("msg_key", "msg_value").agg(F.min_by(F.struct("msg_partition", "msg_offset", "msg_timestamp"),
                                                              F.struct("msg_partition", "msg_offset")).alias("m"))
    r = bedside_critical(parse_vitals(unique.select("m.*", "msg_key", "msg_value"))).where(F.col("patient_id").isNotNull())
    aggs = []
    for c, short in VITAL_STATS:
        aggs += [F.avg(c).alias(f"{short}_mean"), F.min(c).alias(f"{short}_min"), F.max(c).alias(f"{short}_max"),
                 F.stddev_samp(c).alias(f"{short}_std")]
    hr, sys_ = F.col("heart_rate"), F.col("blood_pressure_sys")
    aggs += [count_true("alarm_triggered").alias("alarm_count"), count_true("critical_vitals_flag").alias("critical_count"),
             F.count(F.lit(1)).alias("reading_count"),
             F.max(F.when(F.coalesce(F.col("on_ventilator"), F.lit(False)), 1).otherwise(0)).alias("ventilated"),
             F.avg(F.when(sys_ > 0, hr.cast("double") / sys_)).alias("shock_index_mean"),
             F.count_if(F.col("spo2") < 88).alias("spo2_below_88"), F.count_if(hr > 120).alias("hr_above_120"),
             F.count_if(F.col("temperature") > 39).alias("temp_above_39")]
    g = r.groupBy("patient_id").agg(*aggs).withColumn("alarm_rate", F.col("alarm_count") / F.col("reading_count"))
    died = once(admissions, "admissions", "patient_id", "discharge_status").groupBy("patient_id").agg(
        F.max(F.when(fold_status("discharge_status") == "Expired", 1).otherwise(0)).alias("label"))
    return g.join(died, "patient_id", "left").withColumn("label", F.coalesce(F.col("label"), F.lit(0)))


# ---------------------------------------------------------------- disease risk

DISEASE_LABS = {"Glucose": "lab_glucose", "HbA1c": "lab_hba1c", "Creatinine": "lab_creatinine", "BUN": "lab_bun",
                "Sodium": "lab_sodium", "Potassium": "lab_potassium", "Hemoglobin": "lab_hemoglobin", "WBC": "lab_wbc",
                "Platelets": "lab_platelets", "Total cholesterol": "lab_total_cholesterol",
                "LDL cholesterol": "lab_ldl_cholesterol", "HDL cholesterol": "lab_hdl_cholesterol",
                "Triglycerides": "lab_triglycerides", "NT-proBNP": "lab_nt_probnp"}
DISEASE_TARGETS = {"has_diabetes": ["E11", "E10"], "has_hypertension": ["I10"], "has_heart_failure": ["I50"],
                   "has_kidney_disease": ["N18"]}


def disease_features(patients: DataFrame, admissions: DataFrame, diagnoses: DataFrame, labs: DataFrame,
                     as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per-patient demographics, stay history, last labs and four chronic-disease targets."""
    p = current_patients(patients, as_of, ["dob", "gender", "ethnicity", "insurance_plan_type"])
    a = once(admissions, "admissions", "patient_id", "admit_date", "discharge_date", "icu_hours").groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("n_admissions"), F.avg(elapsed_days("admit_date", "discharge_date")).alias("avg_los"),
        F.sum("icu_hours").cast("bigint").alias("total_icu_hours"))
    lab = _last_values(labs, "patient_id", DISEASE_LABS)
    t = _code_flags(once(diagnoses, "diagnoses", "patient_id", "icd10_code"), "patient_id", DISEASE_TARGETS)
    j = p.join(a, "patient_id", "left").join(lab, "patient_id", "left").join(t, "patient_id", "left")
    return j.select("patient_id", fractional_years(F.col("dob"), as_of).alias("age"), "gender", "ethnicity",
                    "insurance_plan_type", zero("n_admissions", "bigint"), "avg_los", zero("total_icu_hours", "bigint"),
                    *DISEASE_LABS.values(), zero("abnormal_lab_count", "bigint"), *[zero(c) for c in DISEASE_TARGETS])


# ---------------------------------------------------------------- fraud

def _d(c: Column) -> Column:
    """x, or 1 when x is 0 or null."""
    return F.when(c.isNull() | (c == 0), F.lit(1)).otherwise(c)


def fraud_features(claims: DataFrame) -> DataFrame:
    """Per-claim fraud signals; group statistics are aggregated per insurer, patient and plan, then joined back."""
    c = once(claims, "insurance_claims", "insurance_provider", "patient_id", "insurance_plan_type", "claim_status",
             "claim_amount", "approved_amount", "patient_responsibility", "submission_date", "service_date_from",
             "fraud_flag")
    insurer = c.groupBy("insurance_provider").agg(
        (F.count_if(F.col("claim_status") == "Denied") / F.count(F.lit(1))).alias("insurer_denial_rate"))
    patient = c.groupBy("patient_id").agg(F.count(F.lit(1)).alias("patient_claim_count"))
    plan = c.groupBy("insurance_plan_type").agg(F.avg("claim_amount").alias("plan_mean"))
    j = (c.join(insurer, c["insurance_provider"].eqNullSafe(insurer["insurance_provider"]), "left").drop(insurer["insurance_provider"])
         .join(patient, c["patient_id"].eqNullSafe(patient["patient_id"]), "left").drop(patient["patient_id"])
         .join(plan, c["insurance_plan_type"].eqNullSafe(plan["insurance_plan_type"]), "left").drop(plan["insurance_plan_type"]))
    amt = F.col("claim_amount")
    m1000, m5000 = F.pmod(amt, F.lit(1000)), F.pmod(amt, F.lit(5000))
    days = F.datediff("submission_date", "service_date_from")
    return j.select(
        "claim_id", (amt.cast("double") / _d(F.col("approved_amount")).cast("double")).alias("claim_to_approved"),
        "insurer_denial_rate", "patient_claim_count",
        (amt.cast("double") / _d(F.col("plan_mean")).cast("double")).alias("claim_vs_plan_mean"),
        (F.pmod(amt, F.lit(100)) == 0).alias("round_amount"),
        (m1000.between(950, 999) | m5000.between(4900, 4999)).alias("just_under_threshold"),
        days.alias("days_to_submit"), (days > 90).alias("late_submission"),
        (F.col("patient_responsibility").cast("double") / _d(amt).cast("double")).alias("patient_share"),
        F.when(F.coalesce(F.col("fraud_flag"), F.lit(False)), 1).otherwise(0).alias("label"))


# ---------------------------------------------------------------- churn

def churn_features(patients: DataFrame, appointments: DataFrame, admissions: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Engagement of living patients and the churn label (no contact for over a year)."""
    day = date_lit(as_of)
    p = current_patients(patients, as_of, ["registration_date", "deceased_flag"]).where(
        ~F.coalesce(F.col("deceased_flag"), F.lit(False)))
    ap = once(appointments, "appointments", "patient_id", "appointment_date", "appointment_status").where(
        F.col("appointment_date") <= day).groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("n_appointments"),
        (F.count_if(F.col("appointment_status") == "Completed") / F.count(F.lit(1))).alias("completed_rate"),
        (F.count_if(F.col("appointment_status") == "No-Show") / F.count(F.lit(1))).alias("no_show_rate"),
        F.max("appointment_date").alias("last_appointment"))
    ad = once(admissions, "admissions", "patient_id", "admit_date").where(F.to_date("admit_date") <= day).groupBy(
        "patient_id").agg(F.count(F.lit(1)).alias("n_admissions"), F.max(F.to_date("admit_date")).alias("last_admission"))
    j = p.join(ap, "patient_id", "left").join(ad, "patient_id", "left")
    last = F.greatest("last_appointment", "last_admission")
    since = F.datediff(day, last)
    return j.select("patient_id", F.datediff(day, F.col("registration_date")).alias("tenure_days"),
                    F.coalesce(F.col("n_appointments"), F.lit(0)).cast("bigint").alias("n_appointments"), "completed_rate",
                    "no_show_rate", F.coalesce(F.col("n_admissions"), F.lit(0)).cast("bigint").alias("n_admissions"),
                    since.alias("days_since_contact"),
                    F.when(since > 365, 1).otherwise(0).alias("churned"))


# ---------------------------------------------------------------- imaging studies (from radiology notes)

# Severity of a finding, worst first: (score, words). A negated clause reads as normal.
FINDING_SEVERITY = [
    (4, ["malignancy", "carcinoma", "lymphoma", "metastasis", "metastases", "metastatic"]),
    (3, ["hemorrhage", "embolism", "dissection", "pneumothorax", "infarct", "fracture", "perforation"]),
    (2, ["pneumonia", "effusion", "edema", "atelectasis", "stenosis", "cyst"]),
    (0, ["normal", "unremarkable", "unchanged"]),
]
NEGATED_CLAUSE = r"\b(?:no|without|negative for)\b[^.;\n]*"
MODALITIES = [("CT", r"\bCT\b|computed tomography"), ("MR", r"\bMRI\b|magnetic resonance"),
              ("US", r"ultrasound|echocardiogra"), ("CR", r"x-ray|\bCXR\b|radiograph")]


def imaging_features(notes: DataFrame) -> DataFrame:
    """Imaging-study features from radiology reports and notes with an imaging section.

    Findings text is the IMAGING/RADIOLOGY section when present, else the whole
    report. Severity comes from the first keyword group found as whole words (blank text 0, no group 1).
    """
    from carelake.operators.text import section_map

    n = once(notes, "clinical_notes", "note_type", "clinical_text", "is_signed")
    text = F.coalesce(F.col("clinical_text"), F.lit(""))
    sections = section_map(text)
    findings = F.coalesce(sections["imaging"], F.when(F.col("note_type") == "Radiology Report", text))
    studies = n.select("note_id", "is_signed", "note_type", findings.alias("findings")).where(F.col("findings").isNotNull())
    low = F.lower(F.col("findings"))
    stated = F.regexp_replace(low, NEGATED_CLAUSE, "normal")
    sev = F.when(F.trim(F.col("findings")) == "", 0)
    for score, words in FINDING_SEVERITY:
        sev = sev.when(stated.rlike(r"\b(" + "|".join(words) + r")\b"), score)
    sev = sev.otherwise(1)
    modality = F.lit(None).cast("string")
    for code, pat in reversed(MODALITIES):
        modality = F.when(F.col("findings").rlike("(?i)" + pat), code).otherwise(modality)
    count = F.size(F.regexp_extract_all(F.col("findings"), F.lit("(?i)" + "|".join(p for _, p in MODALITIES)), F.lit(0)))
    return studies.select(
        "note_id", F.coalesce(modality, F.lit("CR")).alias("modality"),
        low.contains("contrast").cast("int").alias("has_contrast"),
        (low.contains("critical") | low.contains("urgent")).cast("int").alias("is_critical"),
        F.coalesce(F.col("is_signed"), F.lit(False)).cast("int").alias("is_final_report"),
        F.log1p(F.greatest(count, F.lit(1))).alias("image_count_log"),
        sev.alias("finding_severity"), (sev > 0).cast("int").alias("is_abnormal"))


def study_features(studies: DataFrame) -> DataFrame:
    """What is known of an imaging study when it is taken, its image embedding, and whether the radiologist noted a pathology.

    The findings, the critical flag and the report's state follow from the reading, so they are no inputs.
    """
    return studies.select(
        "image_id", "modality", "body_part", F.coalesce("contrast_used", F.lit(False)).cast("int").alias("has_contrast"),
        F.log1p(F.greatest("image_count", F.lit(1))).alias("image_count_log"), "image_embedding",
        F.col("pathology_noted").isNotNull().cast("int").alias("label")).where(F.col("image_id").isNotNull()).distinct()


# ---------------------------------------------------------------- encodings and splits

ENCODED_COLUMNS = ["gender", "ethnicity", "blood_group", "marital_status", "insurance_plan_type", "admission_type",
                   "admission_source", "ward", "drg_code"]


def label_encode(df: DataFrame, cols=ENCODED_COLUMNS, key: str = "admission_id") -> DataFrame:
    """Alphabetical integer codes per column (null is the text 'None'), fitted with ``StringIndexer``."""
    filled = df.select(key, *[F.coalesce(F.col(c).cast("string"), F.lit("None")).alias(c) for c in cols])
    indexer = StringIndexer(inputCols=list(cols), outputCols=[c + "_idx" for c in cols], stringOrderType="alphabetAsc",
                            handleInvalid="keep")
    coded = indexer.fit(filled).transform(filled)
    return coded.select(key, *[F.col(c + "_idx").cast("int").alias(c) for c in cols])


HASH_BITS = 20


def stratified_split(df: DataFrame, label: str = "label", key: str = "admission_id", test: float = 0.2, folds: int = 5,
                     seed: int = 42) -> DataFrame:
    """Class-balanced holdout and folds from a seeded hash of the key.

    Within each class, rows are ordered by a 20-bit hash of (key, seed);
    the cut-offs are exact quantiles of that order, found from per-class
    counts of hash values (at most 2^20 rows per class, whatever the data
    size), so shares are exact up to hash ties and independent of partitioning.
    """
    u = F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit(seed)), F.lit(1 << HASH_BITS))
    h = df.select(key, label, u.alias("u"))
    counts = h.groupBy(label, "u").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy(label).orderBy("u").rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.select(label, "u", F.sum("c").over(w).alias("cum"),
                        F.sum("c").over(Window.partitionBy(label)).alias("n"))
    cuts = [test + (1 - test) * k / folds for k in range(folds)]  # test cut, then fold boundaries
    thresholds = cum.groupBy(label).agg(*[F.min(F.when(F.col("cum") >= F.col("n") * f, F.col("u"))).alias(f"t{i}")
                                          for i, f in enumerate(cuts)])
    j = h.join(thresholds, h[label].eqNullSafe(thresholds[label]), "left").drop(thresholds[label])
    is_test = F.col("u") <= F.col("t0")
    fold = sum(F.when(F.col("u") > F.col(f"t{i}"), 1).otherwise(0) for i in range(1, folds))
    return j.select(key, label, is_test.alias("is_test"), F.when(is_test, F.lit(None)).otherwise(fold).cast("int").alias("fold"))


# ---------------------------------------------------------------- jobs

def _readmission(spark, root):
    t = Tables(spark, root)
    return readmission_features(t.admissions, t.patients, t.diagnoses, t.lab_results)


def run_los_features(spark: SparkSession, root: str) -> DataFrame:
    return los_features(Tables(spark, root).admissions)


def run_readmission_features(spark: SparkSession, root: str) -> DataFrame:
    return _readmission(spark, root)


def run_icu_features(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return icu_features(t.vitals_feed, t.admissions)


def run_disease_features(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return disease_features(t.patients, t.admissions, t.diagnoses, t.lab_results)


def run_fraud_features(spark: SparkSession, root: str) -> DataFrame:
    return fraud_features(Tables(spark, root).insurance_claims)


def run_churn_features(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return churn_features(t.patients, t.appointments, t.admissions)


def run_imaging_features(spark: SparkSession, root: str) -> DataFrame:
    return imaging_features(Tables(spark, root).clinical_notes)


def run_label_encode_categories(spark: SparkSession, root: str) -> DataFrame:
    return label_encode(_readmission(spark, root))


def run_stratified_split(spark: SparkSession, root: str) -> DataFrame:
    return stratified_split(_readmission(spark, root))


LOS_FEATURES_SQL = """
SELECT DISTINCT admission_id, admission_type, ward, icu_hours, surgery_performed, CAST(actual_cost AS DOUBLE) AS actual_cost,
       drg_code, LEAST(GREATEST((epoch_us(discharge_date) - epoch_us(admit_date)) / 86400000000.0, 0.5), 90.0) AS los_target
FROM admissions WHERE discharge_date IS NOT NULL
"""


FRAUD_FEATURES_SQL = """
WITH c AS (SELECT DISTINCT * FROM insurance_claims),
i AS (SELECT insurance_provider, COUNT(*) FILTER (WHERE claim_status = 'Denied') * 1.0 / COUNT(*) AS r FROM c GROUP BY 1),
p AS (SELECT patient_id, COUNT(*) AS n FROM c GROUP BY 1),
l AS (SELECT insurance_plan_type, AVG(claim_amount) AS m FROM c GROUP BY 1)
SELECT claim_id,
       CAST(claim_amount AS DOUBLE) / CAST(CASE WHEN approved_amount IS NULL OR approved_amount = 0 THEN 1 ELSE approved_amount END AS DOUBLE)
         AS claim_to_approved,
       i.r AS insurer_denial_rate, CAST(p.n AS BIGINT) AS patient_claim_count,
       CAST(claim_amount AS DOUBLE) / CAST(CASE WHEN l.m IS NULL OR l.m = 0 THEN 1 ELSE l.m END AS DOUBLE) AS claim_vs_plan_mean,
       claim_amount % 100 = 0 AS round_amount,
       (claim_amount % 1000 BETWEEN 950 AND 999) OR (claim_amount % 5000 BETWEEN 4900 AND 4999) AS just_under_threshold,
       CAST(submission_date - service_date_from AS INTEGER) AS days_to_submit, submission_date - service_date_from > 90 AS late_submission,
       CAST(patient_responsibility AS DOUBLE) / CAST(CASE WHEN claim_amount IS NULL OR claim_amount = 0 THEN 1 ELSE claim_amount END AS DOUBLE)
         AS patient_share,
       CASE WHEN fraud_flag THEN 1 ELSE 0 END AS label
FROM c LEFT JOIN i ON c.insurance_provider IS NOT DISTINCT FROM i.insurance_provider
LEFT JOIN p ON c.patient_id IS NOT DISTINCT FROM p.patient_id
LEFT JOIN l ON c.insurance_plan_type IS NOT DISTINCT FROM l.insurance_plan_type
"""
