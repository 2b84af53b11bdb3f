import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from carelake.llm import pieces

SCHEMA = "doc_id long, text string, pieces int"
TEXTS = ["The patient was admitted.", "a  b   c", " lead", "trail ", "two\nlines \n x", "naïve Ärzte 東京 🙂", "▁ sign▁",
         "▁", "   ", "\n", "x" * 3000, "tab\tand\r\n", "of the of the"]


@pytest.fixture(scope="module")
def vocab():
    return pieces.Vocabulary(pieces.model_path())


def test_without_dropout_equals_the_models_encoder(vocab):
    model = sentencepiece.SentencePieceProcessor(model_file=pieces.model_path())
    plain = pieces.Encoder(vocab, dropout=0)
    for text in TEXTS:
        if pieces.SPACE not in text:
            assert plain.encode(text).tolist() == model.encode(text), text


@settings(max_examples=150, deadline=None)
@given(st.text(max_size=60) | st.text("ab \n▁é", max_size=30))
def test_round_trip(text):
    vocab = test_round_trip.vocab = getattr(test_round_trip, "vocab", None) or pieces.Vocabulary(pieces.model_path())
    assert pieces.decode(pieces.Encoder(vocab, 3, 0.4).encode(text), vocab) == text


@pytest.mark.parametrize("dropout", [0, 0.1, 0.6])
def test_side_by_side_equals_word_by_word(vocab, dropout):
    words = sorted({"▁" * k + w[a:] for t in TEXTS for w in t.split() for a in range(3) for k in (0, 1, 2)
                    if 0 < len(w[a:]) < 30} | {"▁readmission", "internationalization", "\0", "a\0", "\n"})
    one = [pieces.segment(w, vocab, 2**63 + 12345, dropout) for w in words]
    assert [np.frombuffer(b, np.int32).tolist() for b in pieces.segment_all(words, vocab, 2**63 + 12345, dropout)] == one


def test_seeds_vary_the_segmentation(vocab):
    text = "the patients were readmitted after the operation " * 5
    runs = [pieces.Encoder(vocab, seed, 0.3).encode(text).tolist() for seed in (1, 1, 2)]
    assert runs[0] == runs[1] != runs[2]
    assert len(runs[0]) > len(pieces.Encoder(vocab, dropout=0).encode(text))


def test_tables(spark):
    rows = [(i, t, 1) for i, t in enumerate(TEXTS)] + [(90, None, 1), (91, "", 1), (91, "", 1), (None, "no id", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    out = pieces.encode(docs)
    got = out.collect()
    assert len(got) == len(rows) and all(r.lossless for r in got)
    assert {r.doc_id: r.pieces for r in got}[90] is None
    back = {r.doc_id: r.text for r in pieces.decoded(out).collect()}
    assert back == {r[0]: r[1] for r in rows}
    assert pieces.encode(docs.limit(0)).count() == 0
    assert all(np.array(r.pieces or []).size == r.n_pieces for r in got)


def test_merges_are_dropped_anew_at_each_place(spark, vocab):
    ids = pieces.Encoder(vocab, 5, 0.1).encode("readmission " * 4000)
    text = " ".join(vocab.data[i].decode().replace(" ", "|") for i in ids.tolist())
    assert len(set(text.split("|"))) > 20
    whole = pieces.Encoder(vocab, 5, 0.1).encode("of " * 20_000).size / 20_000 - 1
    assert abs(whole - 0.119) < 0.01  # 0.09 + 0.1 * (0.9 * 0.1 + 0.1 * 2) parts more than one
    docs = spark.createDataFrame([(1, TEXTS[0] * 9, 1), (1, TEXTS[0] * 9, 2), (2, TEXTS[0] * 9, 1)], "doc_id long, text string, copy int")
    assert len({tuple(r.pieces) for r in pieces.encode(docs, number="copy").collect()}) == 3
    assert len({tuple(r.pieces) for r in pieces.encode(docs).collect()}) == 2
