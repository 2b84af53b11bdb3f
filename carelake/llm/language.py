"""Language identification by prediction by partial matching: the language whose byte model codes a text shortest."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carelake.llm.shared import documents, map_arrow, packed

UNKNOWN = "und"
PER_LANGUAGE = 1000  # labelled documents of each language that a model is fitted on, about
LETTER = re.compile(rb"[A-Za-z]")
PIECE = 1 << 18


def has_letter(text: bytes) -> bool:
    return bool(LETTER.search(text)) or (not text.isascii() and any(c.isalpha() for c in text.decode("utf-8", "replace")))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of the documents, by a checksum of the id: never used for fitting."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def gram_counts(labelled: DataFrame, per_language: int = PER_LANGUAGE) -> DataFrame:
    """``lang, gram, n``: how often each four bytes follow each other in a bounded sample of every language.

    The sample takes documents by a hash of their id, about ``per_language`` of each language, as whole texts.
    """
    seen = labelled.groupBy("lang").count()
    share = seen.select("lang", (F.lit(float(per_language)) / F.col("count")).alias("share"))
    uniform = F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(1_000_000)) / 1_000_000.0
    sample = labelled.join(F.broadcast(share), "lang").filter(uniform < F.col("share"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), dtype=object)
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            for lang in sorted(set(langs)):
                data = b"".join(b"\n\n\n" + texts[i] for i in np.flatnonzero(langs == lang))
                a = np.frombuffer(data, np.uint8).astype(np.int64)
                if len(a) < 4:
                    continue
                grams, n = np.unique(a[:-3] << 24 | a[1:-2] << 16 | a[2:-1] << 8 | a[3:], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams)), pa.array(grams), pa.array(n)],
                                                 ["lang", "gram", "n"])

    counted = map_arrow(sample.select("lang", "text"), work, "lang string, gram long, n long")
    return counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


class ByteModel:
    """Code lengths in bits of every byte after the bytes before it, for each language.

    A context of three bytes falls back to two, one and none. In a context seen ``n`` times with ``d`` different
    successors, a byte seen ``c`` times costs ``-log2(c / (n + d))``; any other costs the escape, ``-log2(d / (n + d))``,
    and its price in the next shorter context. Counts stay as fitted while scoring. Only contexts that were seen take
    memory: for each length, ``tables`` has the seen runs of bytes with their prices, and the contexts with their escapes.
    """

    def __init__(self, langs: np.ndarray, grams: np.ndarray, n: np.ndarray):
        self.langs = sorted(set(langs.tolist()))
        which, size = np.searchsorted(self.langs, langs), len(self.langs)
        self.tables = []
        for order in range(4):
            keys, at = np.unique(grams & (1 << 8 * (order + 1)) - 1, return_inverse=True)
            contexts, of = np.unique(keys >> 8, return_inverse=True)
            count = np.zeros((len(keys), size), np.float32)
            np.add.at(count, (at, which), n)
            seen, kinds = np.zeros((2, len(contexts), size), np.float32)
            np.add.at(seen, of, count)
            np.add.at(kinds, of, count > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                escape = np.where(seen > 0, -np.log2(kinds / (seen + kinds)), 0).astype(np.float32)
                known = -np.log2(count / (seen + kinds)[of])
            shorter = np.float32(8)
            if order:
                ends, prices = self.tables[-1][:2]
                shorter = prices[np.searchsorted(ends, keys & (1 << 8 * order) - 1)]
            price = np.where(count > 0, known, escape[of] + shorter).astype(np.float32)
            self.tables.append((keys.astype(np.uint32), price, contexts.astype(np.uint32), escape))

    def bits(self, text: bytes) -> np.ndarray:
        """Code length of the whole text in each language."""
        total = np.zeros(len(self.langs))
        for i in range(0, len(text), PIECE):
            s = np.frombuffer(text[max(0, i - 3):i].rjust(3, b"\n") + text[i:i + PIECE], np.uint8).astype(np.uint32)
            left = s[:-3] << 24 | s[1:-2] << 16 | s[2:-1] << 8 | s[3:]
            for order in reversed(range(4)):
                keys, price, contexts, escape = self.tables[order]
                left = left & np.uint32((1 << 8 * (order + 1)) - 1)
                at = np.minimum(np.searchsorted(keys, left), len(keys) - 1)
                known = keys[at] == left
                total += price[at[known]].sum(0, dtype=np.float64)
                left = left[~known]
                if not len(left):
                    break
                at = np.minimum(np.searchsorted(contexts, left >> 8), len(contexts) - 1)
                total += escape[at[contexts[at] == left >> 8]].sum(0, dtype=np.float64)
            total += 8 * len(left)
        return total

    def predict(self, text: bytes | None) -> tuple[str, float]:
        if text is None or not self.langs or not has_letter(text):
            return UNKNOWN, 0.0
        bits = self.bits(text)
        low = int(bits.argmin())
        return self.langs[low], float(1 / np.exp2(np.maximum(bits[low] - bits, -1000)).sum())


def fit(labelled: DataFrame, per_language: int = PER_LANGUAGE) -> ByteModel:
    """A model of the rows ``doc_id, text, lang`` with both text and language set.

    What reaches the driver is one count for each different run of four bytes in the bounded sample.
    """
    usable = labelled.select("doc_id", "text", "lang").filter("text is not null and lang is not null")
    rows = gram_counts(usable, per_language).toArrow()
    lang = np.array(rows.column("lang").to_pylist(), dtype=object)
    return ByteModel(lang, rows.column("gram").to_numpy(), rows.column("n").to_numpy())


def predicted(docs: DataFrame, model: ByteModel) -> DataFrame:
    """Every row as ``doc`` with ``lang_pred`` and ``score``, the probability of that language among the known ones.

    A text that is null or has no letter gets ``und`` and score 0, as does every text when nothing was labelled.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    given = packed(docs)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(t.as_py()) for t in batch.column(0).field("text").cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], ["doc", "lang_pred", "score"])

    return map_arrow(given, work, StructType([given.schema["doc"]]).add("lang_pred", "string").add("score", "double"))


def identify(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` of every document, learnt from the labelled ones not held out."""
    found = predicted(docs.select("doc_id", "text"), fit(docs.filter(~held_out())))
    return found.select("doc.doc_id", held_out("doc.doc_id").alias("held_out"), "lang_pred", "score")


def keep_known(docs: DataFrame) -> DataFrame:
    """The documents in a recognisable language, each with ``lang`` set to the predicted one."""
    found = predicted(docs, fit(docs.filter(~held_out()))).filter(F.col("lang_pred") != UNKNOWN)
    return found.select(*(F.col("lang_pred" if c == "lang" else f"doc.`{c}`").alias(c) for c in docs.columns))


def run_identify(spark: SparkSession, root: str) -> DataFrame:
    return identify(documents(spark, root))
