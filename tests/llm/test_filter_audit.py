import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from carelake.llm import filter_audit

DOCS, LABELS = "doc_id long, text string, lang string, mask int", "doc_id long, quality int, toxic int"


def failed(text, doc_id, rows):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
             "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
             "E": doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, *_ in rows)}
    return {k for k, v in tests.items() if v}


def slow_audit(rows, labels):
    good, toxic = ({r[0] for r in labels if r[k] == 1 and r[0] is not None} for k in (1, 2))
    docs = [(lang or "", failed(text or "", i, rows), i in good, i in toxic) for i, text, lang, _ in rows]
    out, shapley = {}, Counter()
    for part in {d[0] for d in docs}:
        for order in map("".join, permutations("ABCDE")):
            for step, letter in enumerate(order):
                n = Counter()
                for _, fails, is_good, is_toxic in (d for d in docs if d[0] == part):
                    gone, fits = bool(fails & set(order[:step])), letter in fails
                    n.update(kept=not gone and not fits, removed=fits and not gone, redundant=fits and gone, unique=fails == {letter},
                             good=fits and not gone and is_good, toxic=fits and not gone and is_toxic)
                shapley[part, letter] += n["removed"]
                out[part, order, step + 1] = [n[k] for k in ("kept", "removed", "redundant", "unique", "good", "toxic")]
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def corpus():
    rng = np.random.default_rng(4)
    texts = [None, "", " ", "Ä # b", "same " * 120, " ".join(f"w{i}" for i in range(150)), "LOUD WORDS " + " ".join(f"x{i}" for i in range(99)),
             " ".join(f"v{i}" for i in range(60_000)), *(" ".join(f"y{j}-{i}" for i in range(90 + j)) for j in range(20))]
    rows = [(int(i), texts[rng.integers(len(texts))], [None, "", "de", "en"][rng.integers(4)], 1) for i in rng.permutation(120)]
    rows += [rows[0], (None, "", "en", 1), (None, "", "en", 1)]
    return rows, [(i, i % 2, i % 3 % 2) for i in range(0, 100, 2)] + [(0, 1, None), (None, 1, 1)]


@pytest.mark.parametrize("counters", [1 << 15, 64])
def test_equals_brute_force(spark, monkeypatch, counters):
    monkeypatch.setattr(filter_audit, "COUNTERS", counters)
    rows, labels = corpus()
    got = filter_audit.audit(spark.createDataFrame(rows, DOCS).repartition(3), spark.createDataFrame(labels, LABELS)).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == slow_audit(rows, labels)


def test_the_sketch_clears_most_unique_texts(spark):
    keys = spark.range(20_000).selectExpr("if(id < 50, 7, id) as text_key")
    left = filter_audit.possible(keys, filter_audit.repeats(keys)).collect()
    assert sum(r.text_key == 7 for r in left) == 50 and len(left) < 1000


def test_empty_table(spark):
    assert filter_audit.audit(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)).count() == 0
