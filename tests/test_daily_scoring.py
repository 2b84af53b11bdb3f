import numpy as np
import pytest

from carelake.ml import anomaly
from carelake.sources.tables import Tables


def test_forest_finds_the_odd_claim_and_can_be_stored(spark, tmp_path):
    """Made-up points around one place, and one far away."""
    x = np.random.default_rng(1).normal(size=(900, 2))
    x[17] = 9
    df = spark.createDataFrame([(str(i), float(a), float(b)) for i, (a, b) in enumerate(x)], "id string, a double, b double")
    anomaly.isolation_forest(df, "id", ["a", "b"], trees=40).write.parquet(f"{tmp_path}/forest")
    forest = spark.read.parquet(f"{tmp_path}/forest")
    scores = {r.id: r.anomaly_score for r in anomaly.forest_scores(df, "id", ["a", "b"], forest).collect()}
    assert max(scores, key=scores.get) == "17" and all(0 < s <= 1 for s in scores.values())
    alone = anomaly.forest_scores(df.where("id = '17'"), "id", ["a", "b"], forest).first()
    assert alone.anomaly_score == scores["17"]


def test_scales_are_medians_and_quartiles(spark):
    df = spark.createDataFrame([("a", 1.0, 5.0), ("b", 2.0, 5.0), ("c", 3.0, None), ("d", 10.0, 5.0)], "id string, x double, y double")
    got = {r.id: (r.x, r.y) for r in anomaly.scaled_by(df, "id", anomaly.robust_scales(df, ["x", "y"])).collect()}
    assert got["b"] == (pytest.approx(-0.5 / 3), 0) and got["c"][1] is None
