import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from carelake.llm import repeats

SCHEMA = "doc_id long, text string, key int, size int"


def slow(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = True
        kept = bytes(b for b, g in zip(d, gone) if not g)
        runs = int((np.diff(np.r_[False, gone].astype(int)) == 1).sum())
        out.append((len(d), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()))
    return out


def corpus():
    rng = random.Random(8)
    words = ["the", "patient", "ärztlich", "of", "ward", "x", "\0", "discharge", "note", "東京"]
    text = lambda n: " ".join(rng.choices(words, k=n))
    shared, line = text(60), text(9)
    texts = [text(rng.randint(0, 90)) for _ in range(40)]
    texts += [text(rng.randint(0, 9)) + shared[rng.randint(0, 60):] + text(rng.randint(0, 9)) for _ in range(30)]
    texts += [line + text(20) + line, "ab" * 400, "a" * 700, "a" * 39, None, "", texts[0], texts[0], shared]
    return texts


@pytest.mark.parametrize("largest", [4096, 3])
def test_equals_counting_all_strings(spark, monkeypatch, largest):
    monkeypatch.setattr(repeats, "LARGEST", largest)
    monkeypatch.setattr(repeats, "BATCH", 4000)
    texts = corpus()
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    got = {r.doc_id: tuple(r)[1:5] for r in repeats.remove(docs, 40).collect()}
    assert [got[i] for i in range(len(texts))] == slow(texts, 40)


def test_stretches_and_empty_table(spark, monkeypatch):
    monkeypatch.setattr(repeats, "STRETCH", 1023)
    monkeypatch.setattr(repeats, "PLACE", 10)
    texts = [t.encode() for t in corpus() if t]
    text, start, size, _, content = repeats.anchored(texts, repeats.Hashes(), 40)
    strings = sorted((int(i), int(a) + j) for i, a, n in zip(text, start, size) for j in range(n - 39))
    assert strings == [(i, j) for i, t in enumerate(texts) for j in range(len(t) - 39)]
    assert repeats.remove(spark.createDataFrame([], SCHEMA)).count() == 0
    twice = spark.createDataFrame([(1, "y" * 400 + "z", 1, 1), (1, "y" * 400 + "z", 1, 1), (None, "q", 1, 1)], SCHEMA)
    assert sorted(r.n_removed for r in repeats.remove(twice).collect()) == [0, 401, 401]
