import numpy as np
import pytest
import xxhash

from carelake.llm import shared, simhash

SCHEMA = "doc_id long, text string, fp int"


def slow_fingerprint(text):
    import re

    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components_of(fps):
    ids = sorted(fps)
    label = {i: i for i in ids}
    for _ in ids:
        for i in ids:
            for j in ids:
                if (fps[i] ^ fps[j]).bit_count() <= 2:
                    label[i] = label[j] = min(label[i], label[j])
    return label


def test_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    words = ["Kidney", "stone", "Ärzte", "a b", "x", "dose", "of", "the"]
    texts = {0: None, 1: "", 2: "  \t", 3: "One", 4: "one", 5: "İstanbul É", 6: "w " * 30000}
    for i in range(7, 90):
        texts[i] = " ".join(rng.choice(words, rng.integers(1, 6)))
    texts |= {100 + i: "long shared text about one patient " * 8 + f"end{i}" for i in range(12)}
    df = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], SCHEMA)
    fps = {i: slow_fingerprint(t) for i, t in texts.items()}
    expected = components_of(fps)
    got = {r.doc_id: r for r in simhash.near_duplicates(df).collect()}
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{f:016x}" for i, f in fps.items()}
    assert {i: r.component_id for i, r in got.items()} == expected


@pytest.mark.parametrize("subtree", [4, 64, 10_000])
def test_links_do_not_depend_on_the_subtree_size(spark, subtree):
    rng = np.random.default_rng(1)
    base = rng.integers(-2**63, 2**63 - 1, 40)
    fps = np.unique(np.concatenate([base, *(base ^ (np.int64(1) << rng.integers(0, 62, 40)) for _ in range(5))]))
    df = spark.createDataFrame([(int(f), i) for i, f in enumerate(fps)], "fp long, rep long")
    label = components_of({i: int(f) & (2**64 - 1) for i, f in enumerate(fps)})
    rows = shared.components(simhash.fingerprint_links(df, 2, subtree)).collect()
    assert {r.node: r.component for r in rows} == {i: c for i, c in label.items()
                                                   if sum(c == x for x in label.values()) > 1}


def test_long_chain_is_one_component(spark):
    df = spark.range(300).selectExpr("id as a", "id + 1 as b")
    rows = shared.components(df).collect()
    assert len(rows) == 301 and {r.component for r in rows} == {0}


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "same text here", 7), (1, "same text here", 7), (1, "same text here", 7), (9, "quite another one", 8),
            (None, "same text here", 7)]
    got = simhash.first_of_each_group(spark.createDataFrame(rows, SCHEMA))
    assert got.columns == ["doc_id", "text", "fp"]
    assert sorted((r.doc_id or -1) for r in got.collect()) == [-1, 1, 9]
    assert simhash.first_of_each_group(spark.createDataFrame([], SCHEMA)).count() == 0
