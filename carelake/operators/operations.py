"""Staffing from the roster against demand, and service-level KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.common import DEFAULT_AS_OF, date_lit, elapsed_hours, pct, weekday_monday0
from carelake.functions.quantiles import exact_percentiles
from carelake.sources.tables import Tables, once

DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
SURVEY_DOMAINS = ["doctor_communication", "nurse_communication", "staff_responsiveness", "pain_management",
                  "medication_communication", "discharge_information", "hospital_cleanliness", "hospital_quietness"]


def _shifts(schedule: DataFrame, *cols: str) -> DataFrame:
    """The shifts of the roster, repeated rows once, with their status in lower case."""
    return schedule.select("schedule_id", F.lower(F.trim("status")).alias("status"), *cols).distinct()


def staff_utilization(schedule: DataFrame) -> DataFrame:
    """Shifts by department and shift type, and by employee type: ``grouping`` says which, other group columns are null.

    ``scheduled_shifts``, how many were ``completed`` and ``called_off`` with their shares, overtime hours, and patients
    per shift that recorded them. Shifts are counted once for both groupings.
    """
    s = _shifts(schedule, "department_id", "shift_type", "employee_type", "overtime_hours", "patients_assigned")
    base = s.groupBy("department_id", "shift_type", "employee_type").agg(
        F.count("*").alias("n"), F.count_if(F.col("status") == "completed").alias("done"),
        F.count_if(F.col("status") == "called off").alias("off"), F.sum("overtime_hours").alias("overtime"),
        F.sum("patients_assigned").alias("patients"), F.count("patients_assigned").alias("recorded"))
    null = F.lit(None).cast("string")
    group = F.explode(F.array(
        F.struct(F.lit("department_shift").alias("grouping"), F.col("department_id"), F.col("shift_type"), null.alias("employee_type")),
        F.struct(F.lit("employee_type").alias("grouping"), null.alias("department_id"), null.alias("shift_type"), F.col("employee_type"))))
    keys = ["grouping", "department_id", "shift_type", "employee_type"]
    return base.select(group.alias("g"), "n", "done", "off", "overtime", "patients", "recorded").groupBy(
        *[F.col(f"g.{k}").alias(k) for k in keys]).agg(
        F.sum("n").alias("scheduled_shifts"), F.sum("done").alias("completed"), F.sum("off").alias("called_off"),
        pct(F.sum("done"), F.sum("n")).alias("completion_pct"), pct(F.sum("off"), F.sum("n")).alias("call_off_pct"),
        F.coalesce(F.sum("overtime"), F.lit(0)).cast("double").alias("overtime_hours"),
        F.try_divide(F.sum("patients").cast("double"), F.sum("recorded")).alias("avg_patients_per_shift"))


def staffing_vs_demand(admissions: DataFrame, schedule: DataFrame) -> DataFrame:
    """Admissions per scheduled shift by weekday (Monday 0): demand against staffing."""
    day = lambda c: weekday_monday0(c).alias("weekday")
    demand = once(admissions, "admissions", "admit_date").groupBy(day("admit_date")).agg(F.count("*").alias("admissions"))
    supply = _shifts(schedule, "shift_date").groupBy(day("shift_date")).agg(F.count("*").alias("shifts"))
    j = demand.join(supply, "weekday", "full")
    names = F.array(*[F.lit(d) for d in DAY_NAMES])
    adm = F.coalesce(F.col("admissions"), F.lit(0))
    sh = F.coalesce(F.col("shifts"), F.lit(0))
    return j.select(F.col("weekday").cast("int"), F.element_at(names, F.col("weekday") + 1).alias("day_of_week"),
                    adm.cast("bigint").alias("admissions"), sh.cast("bigint").alias("shifts"),
                    (adm / F.greatest(sh, F.lit(1))).alias("admissions_per_shift"))


def service_level_kpis(labs: DataFrame, billing: DataFrame, schedule: DataFrame, imaging: DataFrame, feedback: DataFrame,
                       as_of=DEFAULT_AS_OF) -> DataFrame:
    """KPI rows (kpi, value, unit): turnaround of labs and imaging, hours worked, survey domains, receivables annualised.

    Hours count for completed shifts. Imaging reports dated before their image are left out.
    """
    tat = elapsed_hours("collection_datetime", "resulted_datetime")
    resulted = labs.where(F.col("resulted_datetime").isNotNull()).select(tat.alias("tat"))
    lab = resulted.agg(F.avg("tat").alias("mean"), (F.count_if(F.col("tat") <= 24) * 100.0 / F.count(F.lit(1))).alias("within_24h"))
    day = date_lit(as_of)
    b = once(billing, "billing", "billing_date", "gross_amount", "amount_due", "payment_status").where(
        (F.col("billing_date") > F.date_sub(day, 365)) & (F.col("billing_date") <= day))
    ar = b.agg((F.sum(F.when(~F.col("payment_status").isin("Paid", "Written Off"), F.col("amount_due"))).cast("double")
                / (F.sum("gross_amount").cast("double") / 365.0)).alias("dar"))
    worked = _shifts(schedule, "scheduled_hours", "actual_hours", "overtime_hours").where(F.col("status") == "completed").agg(
        pct(F.sum("actual_hours"), F.sum("scheduled_hours"), None).alias("hours"),
        pct(F.sum("overtime_hours"), F.sum("actual_hours"), None).alias("overtime"))
    report = elapsed_hours("image_date", "report_datetime")
    read = imaging.select("image_id", report.alias("hours")).distinct().where("hours >= 0").agg(F.avg("hours").alias("mean"))
    surveys = feedback.select("feedback_id", *SURVEY_DOMAINS).distinct().agg(*[F.avg(d).alias(d) for d in SURVEY_DOMAINS])
    rows = [
        ("lab_turnaround_mean_hours", lab.select("mean").scalar(), "hours"),
        ("lab_turnaround_median_hours", F.lit(exact_percentiles(resulted, ["tat"], [0.5])["tat"][0]), "hours"),
        ("lab_results_within_24h_pct", lab.select("within_24h").scalar(), "percent"),
        ("days_in_receivables_annualised", ar.select("dar").scalar(), "days"),
        ("worked_vs_scheduled_hours_pct", worked.select("hours").scalar(), "percent"),
        ("overtime_share_pct", worked.select("overtime").scalar(), "percent"),
        ("imaging_turnaround_hours", read.select("mean").scalar(), "hours"),
        *[(f"survey_{d}_mean", surveys.select(d).scalar(), "score") for d in SURVEY_DOMAINS],
    ]
    spark = labs.sparkSession
    return spark.range(1).select(F.inline(F.array(*[F.struct(F.lit(k).alias("kpi"), v.cast("double").alias("value"),
                                                             F.lit(u).alias("unit")) for k, v, u in rows])))


def run_staff_utilization(spark: SparkSession, root: str) -> DataFrame:
    return staff_utilization(Tables(spark, root).staff_schedule)


def run_staffing_vs_demand(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return staffing_vs_demand(t.admissions, t.staff_schedule)


def run_service_level_kpis(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return service_level_kpis(t.lab_results, t.billing, t.staff_schedule, t.imaging_records, t.patient_feedback)
