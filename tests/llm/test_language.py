import math
import random

import numpy as np

from carelake.llm import language
from carelake.llm.shared import documents

SCHEMA = "doc_id long, text string, lang string, score int"
ENGLISH = "the patient was seen in the clinic and the doctor wrote a note about the visit "
GERMAN = "der Patient wurde in der Klinik untersucht und die Ärztin schrieb einen Brief über den Besuch "


def some(words, n, seed):
    rng = random.Random(seed)
    return " ".join(rng.choices(words.split(), k=n))


def corpus(spark):
    rows = [(i, some((ENGLISH, GERMAN)[i % 2], 30, i), ("en", "de")[i % 2], 1) for i in range(200)]
    odd = [(1000, None, "en", 1), (1001, "", "de", 1), (1002, "12 34 +-", "de", 1), (1003, "der " * 200_000, None, 1),
           (None, ENGLISH, None, 1), (7, ENGLISH, "en", 1)]
    return spark.createDataFrame(rows + odd, SCHEMA)


def test_predicts_held_out_texts(spark):
    got = {r.doc_id: r for r in language.identify(corpus(spark)).collect()}
    assert all(got[i].lang_pred == ("en", "de")[i % 2] for i in range(200) if i != 7)
    assert {got[i].lang_pred for i in (1000, 1001, 1002)} == {"und"} and got[1000].score == 0
    assert got[1003].lang_pred == "de" and got[None].lang_pred == "en"
    assert all(0 <= r.score <= 1 for r in got.values())
    import zlib

    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in got.items() if i is not None)


def test_stage_keeps_columns_and_drops_unknown(spark):
    docs = corpus(spark)
    got = language.keep_known(docs)
    assert got.columns == docs.columns
    assert got.count() == docs.count() - 3 and got.filter("lang is null").count() == 0
    assert language.identify(docs.limit(0)).count() == 0
    assert language.identify(docs.withColumn("lang", docs.lang.cast("string")).filter("lang is null")).filter(
        "lang_pred <> 'und'").count() == 0


def test_code_lengths_are_those_of_partial_matching():
    text = b"abracadabra abracadabra"
    data = np.frombuffer(b"\n\n\n" + text, np.uint8).astype(np.int64)
    grams, n = np.unique(data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:], return_counts=True)
    model = language.ByteModel(np.array(["x"] * len(grams), dtype=object), grams, n)

    def price(context, symbol):
        follow = [text[i] for i in range(len(text)) if (b"\n\n\n" + text)[i + 3 - len(context):i + 3] == context]
        kinds = len(set(follow))
        shorter = (lambda: price(context[1:], symbol)) if context else (lambda: 8.0)
        if not follow:
            return shorter()
        if symbol in follow:
            return -math.log2(follow.count(symbol) / (len(follow) + kinds))
        return -math.log2(kinds / (len(follow) + kinds)) + shorter()

    for probe in (b"abra", b"cad zebra", b"bbb"):
        padded = b"\n\n\n" + probe
        want = sum(price(padded[i:i + 3], padded[i + 3]) for i in range(len(probe)))
        assert math.isclose(model.bits(probe)[0], want, rel_tol=1e-5)


def test_accuracy_on_held_out_documents(spark, sf001):
    docs = documents(spark, sf001)
    found = language.identify(docs).join(docs.select("doc_id", "lang"), "doc_id").filter("held_out and lang_pred <> 'und'")
    right, every = found.filter("lang = lang_pred").count(), found.filter("lang is not null").count()
    assert every > 100 and right >= 0.97 * every


def test_tells_languages_apart_in_other_scripts(spark):
    """Made-up words from two halves of the same block of letters; all of them share their first byte."""
    words = [["".join(chr(0x430 + 16 * half + (i * j) % 16) for j in range(1, 6)) for i in range(1, 40)] for half in (0, 1)]
    rows = [(i, some(" ".join(words[i % 2]), 12, i), ("ru", "uk")[i % 2], 1) for i in range(120)]
    got = language.identify(spark.createDataFrame(rows, SCHEMA)).collect()
    assert all(r.lang_pred == ("ru", "uk")[r.doc_id % 2] for r in got)
