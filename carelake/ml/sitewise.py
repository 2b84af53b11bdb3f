"""Site-wise (federated-style) training of a logistic readmission model across hospitals.

Each round, every hospital starts from the global weights and runs a few epochs on its own training rows; the new
global weights are the row-count weighted mean of the site weights. An epoch is one gradient step over all rows of a
site, summed by Spark, so hospitals of any size are treated alike. This is a training scheme, not an isolation boundary.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carelake.ml.models import READMISSION_NUMERIC, SEED, _job_dir
from carelake.operators import features as feat
from carelake.session import checkpoint_dir
from carelake.sources.tables import Tables, once


def _weight_rows(spark: SparkSession, weights: dict) -> DataFrame:
    """``site, scheme, w`` from ``{(site, scheme): weights}``; Spark knows the size of an Arrow table and broadcasts it."""
    sites, schemes = zip(*weights)
    return spark.createDataFrame(pa.table({"site": sites, "scheme": schemes, "w": [w.tolist() for w in weights.values()]}))


def _probability(cols) -> Column:
    return 1 / (1 + F.exp(-(F.col("w")[0] + sum(F.col("w")[i + 1] * F.col(c) for i, c in enumerate(cols)))))


def _epoch(train: DataFrame, cols, weights: dict, lr: float) -> dict:
    """The weights after one gradient step on all rows of each site."""
    error = train.join(_weight_rows(train.sparkSession, weights), "site").withColumn("e", _probability(cols) - F.col("label"))
    slopes = error.groupBy("site", "scheme").agg(F.array(F.avg("e"), *[F.avg(F.col("e") * F.col(c)) for c in cols]).alias("g"))
    return weights | {(r.site, r.scheme): weights[r.site, r.scheme] - lr * np.array(r.g) for r in slopes.collect()}


def _scores(test: DataFrame, cols, weights: dict) -> DataFrame:
    return test.join(_weight_rows(test.sparkSession, weights), "site").select(
        "site", "scheme", "label", _probability(cols).alias("probability"))


def grouped_auc(scored: DataFrame, keys, ranges: int = 1000) -> DataFrame:
    """Exact ROC AUC per group (ties count half).

    Positives above a score are those of the higher score ranges plus those above it in its own range, so a large
    group is spread over as many tasks as it has ranges.
    """
    g = scored.groupBy(*keys, "probability").agg(F.count_if(F.col("label") == 1).alias("pos"),
                                                 F.count_if(F.col("label") == 0).alias("neg"))
    g = g.withColumn("range", F.floor(F.col("probability") * ranges))
    higher = Window.partitionBy(*keys).orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    before = g.groupBy(*keys, "range").agg(F.sum("pos").alias("n")).withColumn("before", F.sum("n").over(higher)).drop("n")
    inside = Window.partitionBy(*keys, "range").orderBy(F.desc("probability")).rowsBetween(Window.unboundedPreceding, -1)
    g = g.withColumn("inside", F.sum("pos").over(inside)).join(before, [*keys, "range"])
    above = F.coalesce("before", F.lit(0)) + F.coalesce("inside", F.lit(0))
    return g.groupBy(*keys).agg(
        F.sum(F.col("pos") + F.col("neg")).alias("test_rows"),
        F.try_divide(F.sum(F.col("neg") * (above + F.col("pos") / 2.0)),
                     (F.sum("pos") * F.sum("neg")).cast("double")).alias("auc"))


def sitewise_training(features: DataFrame, sites: DataFrame, rounds: int = 15, epochs: int = 5, lr: float = 1.0):
    """Returns ((site, scheme, test_rows, auc) rows, per-round global AUC rows)."""
    cols = [c for c in READMISSION_NUMERIC if c != "surgery"]
    f = features.join(sites, "admission_id").select("admission_id", "site", "label",
                                                    *[F.col(c).cast("double").alias(c) for c in cols])
    u = F.pmod(F.xxhash64("admission_id", F.lit(SEED)), F.lit(1 << 30)) / float(1 << 30)
    f = f.withColumn("u", u).withColumn("is_test", F.col("u") < 0.2)
    train = f.where(~F.col("is_test"))
    stats = train.agg(*[F.struct(F.avg(c).alias("m"), F.stddev_pop(c).alias("s")).alias(c) for c in cols]).first()
    std = [((F.coalesce(F.col(c), F.lit(stats[c]["m"] or 0.0)) - (stats[c]["m"] or 0.0)) / (stats[c]["s"] or 1.0)).alias(c)
           for c in cols]
    site_rows = {r["site"]: r["n"] for r in train.groupBy("site").agg(F.count(F.lit(1)).alias("n")).collect()}
    checkpoint_dir(f.sparkSession)
    f = f.select("site", "label", "is_test", *std).checkpoint()  # keeps the plans of the many short steps small
    train, test = f.where(~F.col("is_test")), f.where(F.col("is_test"))
    start = np.zeros(len(cols) + 1)
    weights = {(site, "local"): start for site in site_rows}
    after_round = []
    for _ in range(rounds):
        weights |= {(site, "sitewise"): start for site in site_rows}
        for _ in range(epochs):
            weights = _epoch(train, cols, weights, lr)
        start = sum(n * weights[site, "sitewise"] for site, n in site_rows.items()) / max(1, sum(site_rows.values()))
        after_round.append(start)
    weights |= {(site, "sitewise"): start for site in site_rows}
    by_round = _scores(test, cols, {(site, str(r)): w for r, w in enumerate(after_round, 1) for site in site_rows})
    history = grouped_auc(by_round, ["scheme"]).select(F.col("scheme").cast("int").alias("round"),
                                                       F.col("auc").alias("global_auc"))
    vec = VectorAssembler(inputCols=cols, outputCol="features").transform(train)
    pooled = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100).fit(vec)
    pooled_scores = pooled.transform(VectorAssembler(inputCols=cols, outputCol="features").transform(test)).select(
        "site", F.lit("pooled").alias("scheme"), "label", vector_to_array("probability")[1].alias("probability"))
    scored = _scores(test, cols, weights).unionByName(pooled_scores)
    result = grouped_auc(scored, ["site", "scheme"]).select("site", "scheme", F.col("test_rows").cast("bigint"), "auc")
    return result, history


def run_sitewise_readmission_training(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    features = feat.readmission_features(t.admissions, t.patients, t.diagnoses, t.lab_results)
    sites = once(t.admissions, "admissions", "hospital_id").select("admission_id", F.col("hospital_id").alias("site"))
    result, history = sitewise_training(features, sites)
    history.write.mode("overwrite").parquet(_job_dir(spark, root, "sitewise") + "/rounds")
    return result
