import math
from collections import defaultdict

from pyspark.sql import functions as F

from carelake.llm import mixing

SCHEMA = "doc_id long, text string, source string, size int"


def shares(sizes):
    """Targets by sharing out the excess again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    total, full = 1.5 * sum(sizes.values()), {}
    while True:
        free = [s for s in names if s not in full]
        left = total - sum(full.values())
        target = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = [s for s in free if target[s] > 2 * sizes[s] + 1e-9]
        if not over:
            return full | target
        full |= {s: 2 * sizes[s] for s in over}


def corpus(spark, n=6000):
    rows = [(i, "word " * (i * 7919 % 60), None if i % 10 == 9 else f"s{min(i % 13, 5)}", 3) for i in range(n)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_targets_and_taken_words(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SLICE", 300)
    docs = corpus(spark)
    rows = mixing.mix(docs).collect()
    source = {r.doc_id: r.source for r in docs.collect()}
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        assert r.taken <= 2 * r.size and r.size == r.doc_id * 7919 % 60
        sizes[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert len(rows) == 6000
    for s, want in shares(sizes).items():
        assert math.isclose(target[s], want, rel_tol=1e-9)
        assert abs(taken[s] - want) <= 60
    assert sorted(rows) == sorted(mixing.mix(docs).collect())


def test_mixed_rows_follow_the_decision(spark):
    docs = corpus(spark, 400)
    want = {r.doc_id: r.copies for r in mixing.mix(docs).collect() if r.copies}
    got = mixing.mixed(docs)
    assert got.columns == docs.columns
    assert {r.doc_id: r["count"] for r in got.groupBy("doc_id").count().collect()} == want


def test_heavier_documents_are_preferred(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("a b c").alias("text"), F.lit("x").alias("source"))
    draws = mixing.drawn(docs, F.when(F.col("doc_id") % 2 == 0, 4.0).otherwise(1.0))
    first = draws.orderBy("mix_key").limit(1000).filter("doc_id % 2 = 0").count()
    assert 720 < first < 880


def test_odd_rows(spark):
    rows = [(1, None, "a", 1), (1, None, "a", 1), (None, "x", None, 1), (4, "", "b", 1), (5, "w " * 50000, "a", 1)]
    got = mixing.mix(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 5 and sum(r.size for r in got) == 50001
    assert mixing.mix(spark.createDataFrame([], SCHEMA)).count() == 0
    assert mixing.mix(spark.createDataFrame([(1, None, "a", 1)], SCHEMA).union(
        spark.createDataFrame([(2, "", "b", 1)], SCHEMA))).filter("taken > 0 or target > 0").count() == 0
