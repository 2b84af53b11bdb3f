"""Patient surveys and the radiology work list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.sources.tables import Tables

PROMOTER, DETRACTOR = 9, 6  # answers from 9 up promote, answers up to 6 detract
PENDING = ("draft", "preliminary")


def patient_experience(feedback: DataFrame) -> DataFrame:
    """Survey results overall, by month and by hospital: ``dimension, group_value`` and the measures.

    Means and shares leave out unanswered questions. The net promoter score is the share of promoters less that of
    detractors, in percent.
    """
    f = feedback.dropDuplicates(["feedback_id"]).select(
        "hospital_id", F.date_format("survey_date", "yyyy-MM").alias("month"), "overall_rating", "sentiment_score",
        "likelihood_recommend")
    answer = F.col("likelihood_recommend")
    promoters, detractors, answers = F.count_if(answer >= PROMOTER), F.count_if(answer <= DETRACTOR), F.count(answer)
    group = F.explode(F.array(*(F.struct(F.lit(n).alias("dimension"), v.alias("group_value")) for n, v in (
        ("overall", F.lit("all")), ("month", F.col("month")), ("hospital", F.col("hospital_id"))))))
    return f.select("*", group.alias("g")).groupBy("g.dimension", "g.group_value").agg(
        F.count(F.lit(1)).alias("surveys"), F.round(F.avg("overall_rating"), 2).alias("mean_rating"),
        F.round(F.avg("sentiment_score"), 3).alias("mean_sentiment"),
        F.round(F.try_divide(promoters * 100, answers), 2).alias("promoter_pct"),
        F.round(F.try_divide((promoters - detractors) * 100, answers), 2).alias("net_promoter_score"))


def radiology_triage(studies: DataFrame) -> DataFrame:
    """Studies that are critical and whose report is pending, oldest first, with the counts of each kind beside them."""
    s = studies.dropDuplicates(["image_id"]).select(
        "image_id", "patient_id", "hospital_id", "modality", "body_part", "image_date",
        F.coalesce("critical_finding", F.lit(False)).alias("critical"),
        F.coalesce(F.lower(F.trim("report_status")).isin(*PENDING), F.lit(True)).alias("pending"))
    counts = s.agg(F.count_if("critical").alias("critical_studies"), F.count_if("pending").alias("pending_studies"))
    queue = s.filter("critical and pending").drop("critical", "pending")
    return queue.select("*", counts.select("critical_studies").scalar().alias("critical_studies"),
                        counts.select("pending_studies").scalar().alias("pending_studies")).orderBy("image_date", "image_id")


def run_patient_experience(spark: SparkSession, root: str) -> DataFrame:
    return patient_experience(Tables(spark, root).patient_feedback)


def run_radiology_triage(spark: SparkSession, root: str) -> DataFrame:
    return radiology_triage(Tables(spark, root).imaging_records)
