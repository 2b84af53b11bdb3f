"""What happened to patients over time: event histories, midnight census, readmission labels and case-mix comparison."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carelake.functions.common import (
    DEFAULT_AS_OF, MICROS_PER_DAY, date_lit, elapsed_days, elapsed_hours, fold_status, is_discharged,
    is_live_discharge, ts_lit,
)
from carelake.sources.tables import Tables, once

TIME_OF_DAY = r"^([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?$"


# ---------------------------------------------------------------- event history

def timeline_events(t: Tables) -> DataFrame:
    """``patient_id, event_time, event_type, record_id`` of every clinical event; copies are still in."""
    at = F.col("appointment_time")
    visit = F.concat_ws(" ", "appointment_date", F.when(at.rlike(TIME_OF_DAY), at).otherwise("00:00"))
    sources = [
        (t.admissions, "admission", F.col("admit_date"), "admission_id"),
        (t.admissions.where("discharge_date is not null"), "discharge", F.col("discharge_date"), "admission_id"),
        (t.diagnoses, "diagnosis", F.col("diagnosis_date"), "diagnosis_id"),
        (t.lab_results, "lab", F.col("collection_datetime"), "result_id"),
        (t.appointments, "appointment", visit, "appointment_id"),
        (t.emergency_visits, "emergency", F.col("arrival_datetime"), "visit_id"),
        (t.clinical_notes, "note", F.col("note_datetime"), "note_id"),
        (t.imaging_records, "imaging", F.col("image_date"), "image_id"),
    ]
    return reduce(DataFrame.unionByName, [
        df.select("patient_id", time.cast("timestamp").alias("event_time"), F.lit(kind).alias("event_type"),
                  F.col(record).alias("record_id")) for df, kind, time, record in sources])


def number_events(events: DataFrame) -> DataFrame:
    """Numbers each patient's events and tells the hours since the previous one.

    A history is sorted month by month, so that even a patient with a large share of all events is spread over tasks.
    The months' event counts and last times, one small row each, carry the numbers and gaps from month to month.
    """
    parts = ["patient_id", "month"]
    events = events.withColumn("month", F.trunc("event_time", "month")).repartition(*parts).distinct()
    before = Window.partitionBy("patient_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = events.groupBy(*parts).agg(F.count("*").alias("n"), F.max("event_time").alias("latest")).select(
        *parts, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"), F.max("latest").over(before).alias("latest"))
    within = Window.partitionBy(*parts).orderBy("event_time", "event_type", "record_id")
    previous = F.coalesce(F.lag("event_time").over(within), "latest")
    return events.join(months, parts).select(
        "patient_id", (F.col("earlier") + F.row_number().over(within)).alias("event_no"), "event_time", "event_type",
        "record_id", elapsed_hours(previous, "event_time").alias("hours_since_previous"))


def run_patient_timeline(spark: SparkSession, root: str) -> DataFrame:
    return number_events(timeline_events(Tables(spark, root)))


PATIENT_TIMELINE_SQL = r"""
WITH e AS (
  SELECT patient_id, admit_date AS event_time, 'admission' AS event_type, admission_id AS record_id FROM admissions
  UNION SELECT patient_id, discharge_date, 'discharge', admission_id FROM admissions WHERE discharge_date IS NOT NULL
  UNION SELECT patient_id, diagnosis_date, 'diagnosis', diagnosis_id FROM diagnoses
  UNION SELECT patient_id, collection_datetime, 'lab', result_id FROM lab_results
  UNION SELECT patient_id, appointment_date + COALESCE(TRY_CAST(appointment_time AS TIME), TIME '00:00'), 'appointment', appointment_id
  FROM appointments
  UNION SELECT patient_id, arrival_datetime, 'emergency', visit_id FROM emergency_visits
  UNION SELECT patient_id, note_datetime, 'note', note_id FROM clinical_notes
  UNION SELECT patient_id, image_date, 'imaging', image_id FROM imaging_records)
SELECT patient_id, ROW_NUMBER() OVER w AS event_no, event_time AS event_time, event_type, record_id,
       (epoch_us(event_time) - epoch_us(LAG(event_time) OVER w)) / 3600000000.0 AS hours_since_previous
FROM e WINDOW w AS (PARTITION BY patient_id ORDER BY event_time, event_type, record_id)
"""


# ---------------------------------------------------------------- midnight census

def daily_census(admissions: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Patients in hospital at the midnight that ends each day up to ``as_of``, by hospital and ward.

    A stay adds one on its first day and takes it back after its last, so long stays cost no more than short ones; days
    are only written out for the sums of a ward.
    """
    place = ["hospital_id", "ward"]
    last = F.least(F.coalesce(F.date_sub(F.to_date("discharge_date"), 1), date_lit(as_of)), date_lit(as_of))
    stays = once(admissions, "admissions", *place, "admit_date", "discharge_date").select(
        *place, F.to_date("admit_date").alias("first"), last.alias("last")).where("first <= last")
    turns = stays.select(*place, F.inline(F.array(
        F.struct(F.col("first").alias("day"), F.lit(1).alias("change")),
        F.struct(F.date_add("last", 1).alias("day"), F.lit(-1).alias("change"))))).groupBy(*place, "day").agg(
        F.sum("change").alias("change"))
    by_day = Window.partitionBy(*place).orderBy("day")
    spans = turns.select(*place, "day", F.sum("change").over(by_day).alias("inpatients"), F.lead("day").over(by_day).alias("next"))
    return spans.where("inpatients > 0").select(
        F.explode(F.sequence("day", F.date_sub("next", 1))).alias("census_date"), *place, "inpatients")


def run_daily_census_history(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return daily_census(Tables(spark, root).admissions, as_of)


DAILY_CENSUS_HISTORY_SQL = """
WITH a AS (SELECT DISTINCT * FROM admissions),
d AS (SELECT UNNEST(generate_series((SELECT MIN(admit_date)::DATE FROM a)::TIMESTAMP, TIMESTAMP '2024-12-31', INTERVAL 1 DAY)) AS day)
SELECT day::DATE AS census_date, hospital_id, ward, COUNT(*) AS inpatients
FROM d JOIN a ON admit_date < day + INTERVAL 1 DAY AND (discharge_date IS NULL OR discharge_date >= day + INTERVAL 1 DAY)
GROUP BY ALL
"""


# ---------------------------------------------------------------- readmission labels

def readmission_labels(admissions: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Labels of each live discharge from the patient's next stay, beside whether the source's own labels agree.

    Admissions and discharges of a patient are read backwards in time, so the next admission is the last one seen.
    """
    flags = ["readmission_within_30d", "readmission_within_90d"]
    stays = once(admissions, "admissions", "patient_id", "admit_date", "discharge_date", "discharge_status", *flags)
    leaving = F.when(F.col("discharge_date").isNotNull() & is_live_discharge(fold_status("discharge_status")), F.struct(
        F.col("discharge_date").alias("at"), F.lit(None).cast("timestamp").alias("arrival"), "admission_id", "discharge_date", *flags))
    coming = F.struct(F.col("admit_date").alias("at"), F.col("admit_date").alias("arrival"), F.lit(None).alias("admission_id"),
                      F.lit(None).alias("discharge_date"), *[F.lit(None).alias(c) for c in flags])
    turns = stays.select("patient_id", F.explode(F.array(coming, leaving)).alias("turn")).where("turn is not null").select(
        "patient_id", "turn.*")
    backwards = Window.partitionBy("patient_id").orderBy(F.desc("at"), F.col("arrival").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    found = turns.withColumn("next_admit_date", F.last("arrival", ignorenulls=True).over(backwards)).where("admission_id is not null")

    def within(days: int):
        end = F.unix_micros("discharge_date") + days * MICROS_PER_DAY
        back = F.coalesce(F.unix_micros("next_admit_date") <= end, F.lit(False))
        return F.when(back, True).when(end <= F.unix_micros(ts_lit(as_of)), False)

    return found.select("admission_id", "patient_id", "discharge_date", "next_admit_date", within(30).alias("readmitted_30d"),
                        within(90).alias("readmitted_90d"), *flags).select(
        "admission_id", "patient_id", "discharge_date", "next_admit_date", "readmitted_30d", "readmitted_90d",
        (F.col("readmitted_30d") == F.col(flags[0])).alias("agrees_30d"),
        (F.col("readmitted_90d") == F.col(flags[1])).alias("agrees_90d"))


def run_readmission_labels(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return readmission_labels(Tables(spark, root).admissions, as_of)


READMISSION_LABELS_SQL = """
WITH a AS (SELECT DISTINCT * FROM admissions),
d AS (
  SELECT admission_id, patient_id, discharge_date, readmission_within_30d AS s30, readmission_within_90d AS s90,
         (SELECT MIN(n.admit_date) FROM a n WHERE n.patient_id = a.patient_id AND n.admit_date > a.discharge_date) AS next
  FROM a WHERE discharge_date IS NOT NULL AND discharge_status NOT IN ('Expired', 'Dead', 'Deceased', 'Still Admitted')),
r AS (
  SELECT *, CASE WHEN next <= discharge_date + INTERVAL 30 DAY THEN TRUE
                 WHEN discharge_date + INTERVAL 30 DAY <= TIMESTAMP '2024-12-31' THEN FALSE END AS r30,
            CASE WHEN next <= discharge_date + INTERVAL 90 DAY THEN TRUE
                 WHEN discharge_date + INTERVAL 90 DAY <= TIMESTAMP '2024-12-31' THEN FALSE END AS r90 FROM d)
SELECT admission_id, patient_id, discharge_date AS discharge_date, next AS next_admit_date,
       r30 AS readmitted_30d, r90 AS readmitted_90d, r30 = s30 AS agrees_30d, r90 = s90 AS agrees_90d
FROM r
"""


# ---------------------------------------------------------------- case mix

def case_mix_outcomes(admissions: DataFrame) -> DataFrame:
    """Each hospital's outcomes beside those that its mix of diagnosis-related groups has among all hospitals.

    Discharges are summed by hospital, measure and group first; everything else works on these sums.
    """
    a = once(admissions, "admissions", "hospital_id", "drg_code", "discharge_status", "readmission_within_30d", "admit_date",
             "discharge_date", "actual_cost").withColumn("status", fold_status("discharge_status"))
    died = F.col("status") == "Expired"
    values = {
        "mortality": died.cast("int"),
        "readmission_30d": F.when(~died, F.col("readmission_within_30d").cast("int")),
        "length_of_stay": elapsed_days("admit_date", "discharge_date"),
        "cost": F.when(F.col("actual_cost") > 0, F.col("actual_cost")),
    }
    lines = F.array(*[F.struct(F.lit(m).alias("measure"), v.cast("decimal(12,2)").alias("value")) for m, v in values.items()])
    sums = a.where(is_discharged("status")).select("hospital_id", "drg_code", F.inline(lines)).where("value is not null").groupBy(
        "hospital_id", "measure", "drg_code").agg(F.count("*").alias("n"), F.sum("value").alias("total"))
    group = Window.partitionBy("measure", "drg_code")
    mean = F.sum("total").over(group).cast("double") / F.sum("n").over(group)
    return sums.withColumn("expected", F.col("n") * mean).groupBy("hospital_id", "measure").agg(
        F.sum("n").alias("discharges"), F.sum("total").cast("double").alias("observed"), F.sum("expected").alias("expected"),
    ).withColumn("ratio", F.try_divide("observed", "expected"))


def run_case_mix_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return case_mix_outcomes(Tables(spark, root).admissions)


CASE_MIX_OUTCOMES_SQL = """
WITH a AS (
  SELECT *, discharge_status IN ('Expired', 'Dead', 'Deceased') AS died FROM (SELECT DISTINCT * FROM admissions)
  WHERE discharge_status <> 'Still Admitted'),
v AS (
  SELECT hospital_id, drg_code, 'mortality' AS measure, died::INT::DOUBLE AS value FROM a
  UNION ALL SELECT hospital_id, drg_code, 'readmission_30d', readmission_within_30d::INT FROM a WHERE NOT died
  UNION ALL SELECT hospital_id, drg_code, 'length_of_stay', floor((epoch_us(discharge_date) - epoch_us(admit_date)) / 86400000000) FROM a
  UNION ALL SELECT hospital_id, drg_code, 'cost', actual_cost FROM a WHERE actual_cost > 0),
m AS (SELECT *, AVG(value) OVER (PARTITION BY measure, drg_code) AS mean FROM v WHERE value IS NOT NULL)
SELECT hospital_id, measure, COUNT(*) AS discharges, SUM(value) AS observed, SUM(mean) AS expected,
       SUM(value) / NULLIF(SUM(mean), 0) AS ratio
FROM m GROUP BY ALL
"""
