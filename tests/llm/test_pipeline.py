import pytest

import corpus_pipeline

#: Names that the stages use for columns of their own.
SCHEMA = """doc_id long, text string, lang string, source string, n_chars long, copy int, mix_copy int, doc string, clean string,
component_id string, nth string"""


@pytest.fixture()
def docs(spark):
    """Made-up documents: different ones, near copies, repeated rows, nulls, an e-mail address and a long text."""
    own = (5, 6, "d", None, "c", "n")
    many = lambda i, n: " ".join(f"word{(i * 7919 + j * j) % 5003}" for j in range(n))
    rows = [(i, many(i, 40 + i % 9), "en", f"s{i % 3}", 1, *own) for i in range(120)]
    rows += [(200 + i, many(3, 43), "en", "s0", 1, *own) for i in range(5)] + rows[:2]
    rows += [(300, None, None, None, None, *own), (301, "", "en", "s1", 0, *own), (302, "12 34", None, "s1", 5, *own),
             (None, many(900, 50), None, None, 1, *own), (303, "write to jane@example.org " + many(77, 60), "en", None, 1, *own),
             (304, many(500, 60_000), "en", "s2", 1, *own)]
    return spark.createDataFrame(rows, SCHEMA)


def test_stages_hand_on_whole_documents(spark, docs):
    out = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, out, "").cache()
        assert set(docs.columns) == set(out.columns), name
        ids = {r.doc_id for r in out.select("doc_id").collect()}
        assert not ids & {300, 301, 302} and ids <= {r.doc_id for r in docs.collect()}
        if name != "language":
            assert not ids & set(range(200, 205))
    assert out.filter("text like '%jane@%'").count() == 0
    rows = out.groupBy("doc_id", "mix_copy").count().collect()
    assert all(r["count"] == 1 for r in rows) and out.filter("copy <> 5").count() == 0
    pieces = corpus_pipeline.STAGES[-1][1](spark, out, "")
    assert pieces.filter("lossless").count() == out.count()


def test_empty_table(spark, docs):
    out = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        out = stage(spark, out, "")
    assert out.count() == 0
