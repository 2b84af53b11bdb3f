import hashlib

import numpy as np
import pytest

from carelake.llm import periodic


def slow_runs(w):
    """Every maximal stretch of each period, smallest period only."""
    found = {}
    for q in range(1, len(w) // 3 + 1):
        i = 0
        while i + q < len(w):
            if w[i] != w[i + q]:
                i += 1
                continue
            s = i
            while i + q < len(w) and w[i] == w[i + q]:
                i += 1
            if i + q - s >= max(24, 3 * q) and (s, i + q - s) not in found:
                found[s, i + q - s] = q
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def made_up_texts(seed, n=60):
    """Words that repeat with all kinds of periods, with breaks, overlaps and powers of shorter periods."""
    rng = np.random.default_rng(seed)
    for _ in range(n):
        words = []
        for _ in range(rng.integers(1, 6)):
            unit = rng.integers(0, rng.choice([2, 3, 50]), rng.integers(1, rng.choice([3, 20, 90])))
            words += list(np.resize(unit, int(len(unit) * rng.uniform(0.5, 7))))
        yield [b"%d" % w for w in words]


@pytest.mark.parametrize("seed", range(4))
def test_equals_brute_force(seed):
    texts = list(made_up_texts(seed))
    assert periodic.runs_of_texts(texts) == [slow_runs(t) for t in texts]


def test_transform_is_exact():
    rng = np.random.default_rng(2)
    short, long = rng.integers(0, periodic.PRIME, (3, 8)), rng.integers(0, periodic.PRIME, (3, 16))
    want = [[sum(int(short[r, i]) * int(long[r, (d + i) % 16]) for i in range(8)) % periodic.PRIME for d in range(16)]
            for r in range(3)]
    assert periodic.correlation(short, long).tolist() == want


def test_equal_short_texts_are_no_run_together():
    assert periodic.runs_of_texts([[b"a", b"b"]] * 200) == [[]] * 200


def test_report_and_odd_rows(spark):
    long_text = " ".join(f"w{i % 4001}" for i in range(60_000))
    rows = [(1, None, 7), (2, "", 7), (3, "a b " * 12, 7), (3, "a b " * 12, 7), (4, "one two", 7), (None, "x\t" * 30, 7), (5, long_text, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    got = sorted((tuple(r) for r in periodic.report(docs).collect()), key=lambda r: r[0] or 0)
    none = (0, None, None, None, None, sha(""))
    assert got == [(None, 1, 0, 30, 1, 30000, sha("0,30,1\n"), sha("x")), (1, *none, sha("")), (2, *none, sha("")),
                   *[(3, 1, 0, 24, 2, 12000, sha("0,24,2\n"), sha("a b"))] * 2, (4, *none, sha("one two")),
                   (5, 1, 0, 60000, 4001, 14996, sha("0,60000,4001\n"), sha(" ".join(f"w{i}" for i in range(4001))))]
    assert periodic.report(docs.limit(0)).count() == 0


def test_strongest_run_ties_go_to_the_first(spark):
    row = spark.createDataFrame([([(9, 40, 10), (2, 28, 7), (2, 24, 6)],)], "runs array<struct<start:long,length:long,period:long>>")
    assert tuple(row.select(periodic.strongest("runs")).first()[0]) == (2, 24, 6)
