"""Isolation-forest anomaly scores for claims.

Each tree is grown on its own sample of 256 claims: one pass draws every
claim into about 3 x 256 / n of the trees by a seeded hash, a per-tree window
keeps the 256 smallest draws, and ``applyInPandas`` grows each tree on its
256 rows. The forest is a table of nodes, a few hundred for each tree, that can
be stored and applied to other claims later. It is broadcast, and every claim is
scored in ``mapInPandas`` with vectorised path lengths.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carelake.functions.quantiles import exact_percentiles
from carelake.operators import features as feat
from carelake.session import input_dir, ship_package

EULER = 0.5772156649015329
FRAUD_FEATURES = ["claim_to_approved", "insurer_denial_rate", "patient_claim_count", "claim_vs_plan_mean", "round_amount",
                  "just_under_threshold", "days_to_submit", "late_submission", "patient_share"]
NODE_SCHEMA = "tree int, node int, feature int, threshold double, left int, right int, length double"


def c_factor(n: float) -> float:
    """Average path length of an unsuccessful search in a binary search tree of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + EULER) - 2.0 * (n - 1) / n


def _grower(cols, sample: int, seed: int):
    height = int(math.ceil(math.log2(sample)))

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        rng = np.random.default_rng(seed * 100003 + tree)
        x = pdf[cols].to_numpy(dtype=float)
        nodes = []

        def build(idx, depth):
            node = len(nodes)
            nodes.append([tree, node, -1, 0.0, -1, -1, depth + c_factor(len(idx))])
            if depth >= height or len(idx) <= 1:
                return node
            sub = x[idx]
            spread = sub.max(axis=0) - sub.min(axis=0)
            usable = np.flatnonzero(spread > 0)
            if usable.size == 0:
                return node
            f = int(rng.choice(usable))
            t = float(rng.uniform(sub[:, f].min(), sub[:, f].max()))
            left = idx[sub[:, f] < t]
            right = idx[sub[:, f] >= t]
            nodes[node][2], nodes[node][3] = f, t
            nodes[node][4] = build(left, depth + 1)
            nodes[node][5] = build(right, depth + 1)
            return node

        build(np.arange(len(x)), 0)
        return pd.DataFrame(nodes, columns=["tree", "node", "feature", "threshold", "left", "right", "length"])

    return grow


def _inputs(df: DataFrame, key: str, cols) -> DataFrame:
    return df.select(key, *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in cols])


def isolation_forest(df: DataFrame, key: str, cols, trees: int = 200, sample: int = 256, seed: int = 11) -> DataFrame:
    """The nodes of a forest grown on ``df``. ``length`` is the path length of the rows that end in a node."""
    ship_package(df.sparkSession)
    x = _inputs(df, key, cols)
    frac = min(1.0, 3.0 * sample / max(x.count(), 1))

    def draw(t):
        return F.pmod(F.xxhash64(F.col(key), t, F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)

    member = F.filter(F.sequence(F.lit(0), F.lit(trees - 1)), lambda t: draw(t) < frac)
    drawn = x.select("*", F.explode(member).alias("tree")).withColumn("u", draw(F.col("tree")))
    kept = drawn.withColumn("rk", F.row_number().over(Window.partitionBy("tree").orderBy("u", key))).where(
        F.col("rk") <= sample)
    return kept.groupBy("tree").applyInPandas(_grower(list(cols), sample, seed), NODE_SCHEMA)


def forest_scores(df: DataFrame, key: str, cols, forest: DataFrame, sample: int = 256) -> DataFrame:
    """Score in (0, 1] by a grown forest: 2^(-mean path length / c(sample)); higher is more anomalous."""
    spark = df.sparkSession
    ship_package(spark)
    nodes = forest.toPandas().sort_values(["tree", "node"])
    shape = (int(nodes["tree"].max()) + 1, int(nodes["node"].max()) + 1)
    arrays = {k: np.full(shape, -1 if k in ("feature", "left", "right") else 0.0) for k in ("feature", "threshold", "left", "right", "length")}
    for k in arrays:
        arrays[k][nodes["tree"].to_numpy(), nodes["node"].to_numpy()] = nodes[k].to_numpy()
    grown = np.unique(nodes["tree"].to_numpy())
    model = spark.sparkContext.broadcast({k: v[grown] for k, v in arrays.items()})
    norm = c_factor(sample)

    def score(batches):
        m = model.value
        for pdf in batches:
            v = pdf[list(cols)].to_numpy(dtype=float)
            total = np.zeros(len(v))
            rows = np.arange(len(v))
            for t in range(m["feature"].shape[0]):
                node = np.zeros(len(v), dtype=int)
                active = m["feature"][t, node] >= 0
                while active.any():
                    f = m["feature"][t, node[active]].astype(int)
                    go_left = v[rows[active], f] < m["threshold"][t, node[active]]
                    node[active] = np.where(go_left, m["left"][t, node[active]], m["right"][t, node[active]])
                    active = m["feature"][t, node] >= 0
                total += m["length"][t, node]
            mean = total / m["feature"].shape[0]
            yield pd.DataFrame({key: pdf[key], "anomaly_score": np.power(2.0, -mean / norm)})

    return _inputs(df, key, cols).mapInPandas(score, f"{key} string, anomaly_score double")


def robust_scales(df: DataFrame, cols) -> DataFrame:
    """``feature, center, spread``: the median and interquartile range of each column."""
    rows = [(c, q2, None if q1 is None else q3 - q1) for c, (q1, q2, q3) in exact_percentiles(df, cols, [0.25, 0.5, 0.75]).items()]
    return df.sparkSession.createDataFrame(rows, "feature string, center double, spread double")


def scaled_by(df: DataFrame, key: str, scales: DataFrame) -> DataFrame:
    """The columns of ``scales`` less their center, in units of their spread; 0 where that is 0."""
    return df.select(key, *[F.when(F.lit(r.spread == 0) & F.col(r.feature).isNotNull(), 0.0).otherwise(
        (F.col(r.feature) - F.lit(r.center)) / F.lit(r.spread or None)).alias(r.feature) for r in scales.collect()])


def _claim_signals(features: DataFrame) -> DataFrame:
    return features.select("claim_id", *[F.col(c).cast("double").alias(c) for c in FRAUD_FEATURES])


def save_claim_forest(features: DataFrame, path: str, trees: int = 200, sample: int = 256) -> None:
    """Grows a forest on all claims and stores it with the scales of its inputs."""
    signals = _claim_signals(features)
    robust_scales(signals, FRAUD_FEATURES).coalesce(1).write.mode("overwrite").parquet(path + "/scales")
    scaled = scaled_by(signals, "claim_id", features.sparkSession.read.parquet(path + "/scales"))
    isolation_forest(scaled, "claim_id", FRAUD_FEATURES, trees, sample).coalesce(1).write.mode("overwrite").parquet(path + "/forest")


def score_claims(features: DataFrame, path: str, sample: int = 256) -> DataFrame:
    """``claim_id, anomaly_score`` by a stored forest: equal features always get the same score."""
    spark = features.sparkSession
    scaled = scaled_by(_claim_signals(features), "claim_id", spark.read.parquet(path + "/scales"))
    return forest_scores(scaled, "claim_id", FRAUD_FEATURES, spark.read.parquet(path + "/forest"), sample)


def claim_anomaly_scores(claims: DataFrame, path: str, trees: int = 200, sample: int = 256) -> DataFrame:
    """Anomaly scores of all claims by a forest grown on them, which stays stored under ``path``."""
    features = feat.fraud_features(claims)
    save_claim_forest(features, path, trees, sample)
    return score_claims(features, path, sample)


def run_claim_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    from carelake.sources.tables import Tables

    return claim_anomaly_scores(Tables(spark, root).insurance_claims, input_dir(spark, "claim_forest", root))
