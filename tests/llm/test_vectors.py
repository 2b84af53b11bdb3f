import numpy as np
from pyspark.sql import functions as F

from carelake.llm import exact_search, neighbours
from carelake.llm.shared import embeddings

SCHEMA = "vec_id long, embedding array<float>, score int"
ODD = [(900, None, 1), (901, [1.0, None], 1), (902, [float("nan"), 1.0], 1), (903, [float("inf"), 1.0], 1), (904, [], 1),
       (None, [1.0, 1.0], 1)]


def usable(df):
    rows = [(r.vec_id, r.embedding) for r in df.collect()]
    rows = [(i, v) for i, v in rows if i is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    return sorted(rows, key=lambda r: r[0])


def brute(rows, step, k, change):
    ids, x = np.array([r[0] for r in rows]), np.array([[change(c) for c in r[1]] for r in rows])
    out = {}
    for i in np.flatnonzero(ids % step == 0):
        s = x @ x[i]
        out[int(ids[i])] = [(int(ids[j]), s[j]) for j in sorted(range(len(ids)), key=lambda j: (-s[j], ids[j])) if j != i][:k]
    return out


def table(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=5).round(2).tolist(), 1) for i in range(300)]
    rows += [(i, [0.5, 0.25, 0.0, 0.0, -1.0], 1) for i in range(300, 420)]
    return spark.createDataFrame(rows + ODD, SCHEMA)


def test_exact_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(exact_search, "ROWS", 100)
    monkeypatch.setattr(exact_search, "QUERIES", 4)
    df = table(spark)
    want = brute(usable(df), 50, 5, lambda c: int(np.floor(256 * c)))
    got = {}
    for r in exact_search.search(df, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got == want
    assert exact_search.search(df.limit(0), F.col("vec_id") % 50 == 0).count() == 0
    assert exact_search.search(df.filter("vec_id in (0, 1)"), F.col("vec_id") % 50 == 0).count() == 1


def test_postings_add_up_to_inner_products():
    rng = np.random.default_rng(0)
    q, x = rng.integers(-3, 3, (7, 9)), rng.integers(-2, 2, (600, 9))
    assert (exact_search.accumulate(q, x) == q @ x.T).all()


def test_neighbours_on_clustered_and_equal_vectors(spark):
    df = table(spark)
    want = brute(usable(df), 20, 20, float)
    got = {}
    for r in neighbours.nearest(df, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(got) == set(want) and all(len(v) == 20 for v in got.values())
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.9 * 20 * len(want)
    zero = spark.createDataFrame([(0, [0.0, 0.0], 1), (20, [1.0, 0.0], 1), (21, [0.5, 2.0], 1)], SCHEMA)
    assert [tuple(r) for r in neighbours.nearest(zero, F.col("vec_id") % 20 == 0).collect()] == [(20, 1, 21, 0.5)]
    assert neighbours.nearest(df.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_recall_on_unstructured_vectors(spark, sf001):
    df = embeddings(spark, sf001)
    want = brute(usable(df), 20, 20, float)
    rows = neighbours.nearest(df, F.col("vec_id") % 20 == 0).collect()
    hits = sum(r.vec_id in {i for i, _ in want[r.query_id]} for r in rows)
    assert hits >= 0.9 * sum(map(len, want.values()))


def test_hilbert_curve_moves_one_step_at_a_time():
    points = np.array(np.meshgrid(*[np.arange(8)] * 3)).reshape(3, -1).T
    order = np.argsort(neighbours.hilbert(points, 3))
    assert (np.abs(np.diff(points[order], axis=0)).sum(axis=1) == 1).all()


def test_queries_meet_a_small_part_of_clustered_vectors(spark, monkeypatch):
    """Made-up vectors of equal length in 400 clusters."""
    rng = np.random.default_rng(4)
    v = (rng.normal(size=(400, 1, 16)) + rng.normal(size=(400, 60, 16)) * 0.05).reshape(-1, 16)
    v = (v / np.linalg.norm(v, axis=1)[:, None])[rng.permutation(len(v))]
    fitted, fit = [], neighbours.windows
    monkeypatch.setattr(neighbours, "windows", lambda n, width: fitted.append(fit(n, width)) or fitted[0])
    df = spark.createDataFrame([(i, x.tolist(), 1) for i, x in enumerate(v)], SCHEMA)
    rows = neighbours.nearest(df, F.col("vec_id") % 20 == 0).collect()
    scores = v[::20] @ v.T
    scores[np.arange(len(scores)), np.arange(0, len(v), 20)] = -1
    want = np.argsort(-scores, axis=1)[:, :20]
    assert sum(r.vec_id in want[r.query_id // 20] for r in rows) >= 0.9 * want.size
    segments, reach = fitted[0]
    assert neighbours.CURVES * (2 * reach + 1) / segments < 0.05
