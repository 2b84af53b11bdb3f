import re

import numpy as np
import pytest

from carelake.llm import shingle_join

SCHEMA = "doc_id long, text string, key int, n string"


def slow_components(texts):
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    parent = {i: i for i in texts}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(texts)
    for x, i in enumerate(ids):
        for j in ids[x + 1:]:
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((top(i), top(j)))
                parent[b] = a
    return {i: (len(sets[i]), top(i)) for i in ids}


def made_up_texts(seed):
    """Families of texts that drift apart word by word, shared passages, short texts and odd ones."""
    rng = np.random.default_rng(seed)
    word = lambda: f"W{rng.integers(3000)}"
    passage = [word() for _ in range(60)]
    texts = {0: None, 1: "", 2: " \t", 3: "One two", 4: "one TWO", 5: "one", 6: " ".join(f"z{i}" for i in range(40_000)), 7: "É a b c d e", 8: "é a b c d e"}
    for _ in range(12):
        base = [word() for _ in range(rng.integers(5, 300))]
        for _ in range(rng.integers(1, 14)):
            for _ in range(rng.integers(0, 1 + len(base) // 40)):
                base[rng.integers(len(base))] = word()
            texts[len(texts)] = " ".join(passage * (rng.random() < 0.2) + base)
    return texts


@pytest.mark.parametrize("seed, block", [(1, 1 << 21), (2, 900)])
def test_equals_brute_force(spark, monkeypatch, seed, block):
    monkeypatch.setattr(shingle_join, "BLOCK", block)
    monkeypatch.setattr(shingle_join, "BUCKET", 5000)
    texts = made_up_texts(seed)
    want = slow_components(texts)
    assert 20 < len({c for _, c in want.values()}) < len(texts) - 20
    rows = [(i, t, 1, "x") for i, t in texts.items()]
    got = shingle_join.similar_documents(spark.createDataFrame(rows + rows[3:5], SCHEMA).repartition(3)).collect()
    assert len(got) == len(rows) + 2 and {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want


def test_search_finds_every_similar_set():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 10_000, 200)
    sets = [np.unique(np.where(rng.random(200) < rng.random() * 0.3, rng.integers(0, 10_000, 200), base)) for _ in range(80)]
    sizes, owners = np.array([len(s) for s in sets]), np.repeat(np.arange(80), [len(s) for s in sets])
    order = np.argsort(np.concatenate(sets), kind="stable")
    for s in sets:
        want = [i for i, t in enumerate(sets) if 5 * len(np.intersect1d(s, t)) >= 4 * len(np.union1d(s, t))]
        assert shingle_join.search((np.concatenate(sets)[order], owners[order]), sizes, s).tolist() == want


def test_rows_without_id_and_empty_table(spark):
    rows = [(None, "a b c", 1, ""), (7, "A b c", 1, ""), (None, "lonely", 1, ""), (None, None, 1, "")]
    got = shingle_join.similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in got) == [(0, 0, 0), (0, 1, 0), (0, 1, 7), (7, 1, 7)]
    assert shingle_join.similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0
