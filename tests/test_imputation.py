import numpy as np
import pytest
from pyspark.sql import functions as F

from carelake.operators import imputation
from carelake.sources.tables import Tables


def slow_impute(rows, k=5):
    """Every patient against all others."""
    ids, v = sorted(rows), np.array([rows[i] for i in sorted(rows)], float)
    out = {}
    for i, name in enumerate(ids):
        apart = (v - v[i]) ** 2
        shared = (~np.isnan(apart)).sum(1)
        with np.errstate(divide="ignore", invalid="ignore"):
            distance = np.sqrt(np.nansum(apart, 1) * (v.shape[1] / shared))
        own = v[i].copy()
        for t in np.flatnonzero(np.isnan(own)):
            donors = sorted((distance[j], ids[j], v[j, t]) for j in range(len(ids)) if shared[j] and not np.isnan(v[j, t]))[:k]
            if donors:
                own[t] = np.mean([d[2] for d in donors])
        out[name] = own
    return out


def same(got, want):
    assert {r.patient_id for r in got} == set(want) and len(got) == len(want)
    for r in got:
        np.testing.assert_allclose(np.array([np.nan if x is None else x for x in r[1]], float), want[r.patient_id], rtol=1e-9)


@pytest.mark.parametrize("block", [10_000, 25])
def test_equals_brute_force(spark, block):
    rng = np.random.default_rng(8)
    v = rng.normal(size=(700, 4)).round(1) + rng.integers(0, 4, (700, 1)) * 5
    v[rng.random(v.shape) < 0.3] = np.nan
    v[:200] = [1.5, np.nan, 2, 3]  # many equal patients
    v[200:203] = [[np.nan] * 3 + [9]] * 3
    rows = {f"P{i:04}": r for i, r in enumerate(v) if not np.isnan(r).all()}
    means = spark.createDataFrame([(p, [None if np.isnan(x) else float(x) for x in r]) for p, r in rows.items()],
                                  "patient_id string, v array<double>")
    same(imputation.impute_from_neighbours(means, 4, 5, block).collect(), slow_impute(rows))


def test_far_blocks_are_left_out(spark):
    means = spark.range(8000).select(F.col("id").cast("string").alias("patient_id"),
                                     F.array(F.col("id").cast("double"), F.when(F.col("id") % 2 == 0, F.lit(1.0))).alias("v"))
    rows = imputation.in_blocks(means, 2, 100)
    edge = lambda f: F.array(f(F.col("v")[0]), f(F.col("v")[1]))
    bounds = imputation.Bounds(rows.groupBy("place", "pattern").agg(
        F.count("*").alias("count"), edge(F.min).alias("low"), edge(F.max).alias("high")).toArrow())
    met = [len(bounds.near(i, 1, 5)) for i in np.flatnonzero(bounds.pattern == 1)]
    assert len(bounds.place) > 60 and max(met) <= 20


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_lab_table(spark, folder, request):
    root = request.getfixturevalue(folder)
    rows = {r.patient_id: [np.nan if x is None else x for x in r.v]
            for r in imputation.lab_means(Tables(spark, root).lab_results).collect()}
    got = imputation.run_knn_impute_labs(spark, root)
    assert got.columns == ["patient_id", "hba1c", "creatinine", "bun", "wbc", "hemoglobin"]
    same(got.select("patient_id", F.array(*got.columns[1:]).alias("v")).collect(), slow_impute(rows))


def test_a_patient_asks_few_blocks(spark):
    """Made-up rows, spread evenly over three tests; each patient that lacks the fourth meets few of the others."""
    means = spark.range(40_000).select(F.col("id").cast("string").alias("patient_id"), F.array(
        *[F.rand(i) for i in range(3)], F.when(F.col("id") % 2 == 0, F.lit(1.0))).alias("v"))
    rows = imputation.in_blocks(means, 4, 100).checkpoint()
    asked, find = spark.sparkContext.accumulator(0), imputation.nearest_of_block

    def counted(table, k, donors):
        asked.add(table.num_rows - table.column("test").null_count if donors else 0)
        return find(table, k, donors)

    imputation.nearest_of_block = counted
    try:
        assert imputation.nearest_donors(rows, 4, 5).count() == 20_000 * 5
    finally:
        imputation.nearest_of_block = find
    assert 20_000 <= asked.value < 20_000 * 12
