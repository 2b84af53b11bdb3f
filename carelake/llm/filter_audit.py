"""How text filters interact: what each one removes after others, in every order."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.shared import documents, map_arrow, stored

CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MARKS = re.compile(r"[#$%&*|]")

#: Whether a text fails, from the text, its UTF-8 bytes and its words; filters are applied by letter.
FILTERS: dict[str, Callable[[str, bytes, list[bytes]], bool]] = {
    "A": lambda text, data, words: len(words) < 100,
    "B": lambda text, data, words: 100 * len(set(words)) < 80 * len(words),
    "C": lambda text, data, words: 100 * (len(data) - len(data.translate(None, CAPITALS))) > 10 * len(text),
    "D": lambda text, data, words: MARKS.search(text) is not None,
}
REPEATED = "E"  # fails if a smaller doc_id has the same text

PER_TEXT = 16  # counters of the sketch for each document
COUNTERS = 1 << 29  # most counters; what is sent to the executors has one bit for each, 64 MB
BITS = 1 << 15  # bits of one part of that


def judged(docs: DataFrame) -> DataFrame:
    """``doc_id, part, text_key, mask`` of every document; a bit of ``mask`` stands for each filter that it fails."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masks = []
            for value in batch.column(3):
                text = value.as_py()
                data = text.encode()
                words = data.split()
                masks.append(sum(fails(text, data, words) << i for i, fails in enumerate(FILTERS.values())))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(masks, pa.int32())],
                                             ["doc_id", "part", "text_key", "mask"])

    text = F.coalesce("text", F.lit(""))
    given = docs.select(F.col("doc_id").cast("long"), F.coalesce("lang", F.lit("")).alias("part"),
                        F.xxhash64(text).alias("text_key"), text.alias("text"))
    return map_arrow(given, work, "doc_id long, part string, text_key long, mask int")


class Repeats:
    """A merged counting Bloom filter, reduced to one bit per counter: whether it has counted two texts or more."""

    def __init__(self, counters: int, parts: pa.Table):
        self.counters = counters
        self.bits = np.zeros(-(-counters // BITS) * BITS // 8, np.uint8)
        for at, bits in zip(parts.column("part").to_pylist(), parts.column("bits").to_pylist()):
            self.bits[at * BITS // 8:(at + 1) * BITS // 8] = np.frombuffer(bits, np.uint8)

    def possible(self, slots: pa.Array) -> np.ndarray:
        """False for the texts that certainly stand only once, from the two counters of each."""
        at = slots.flatten().to_numpy().reshape(-1, 2)
        return (self.bits[at >> 3] >> (at & 7) & 1).all(axis=1)


def slots(counters: int) -> F.Column:
    return F.array(*(F.pmod(F.xxhash64("text_key", F.lit(i)), F.lit(counters)) for i in range(2)))


def repeats(texts: DataFrame) -> Repeats:
    """Counts the texts ``text_key`` in a sketch that grows with their number.

    Each task counts its own texts and the counts are added up; only counters that reach two are gathered. Beyond
    ``COUNTERS / PER_TEXT`` documents, the sketch clears fewer texts, which then are compared like possible repeats.
    """
    counters = min(COUNTERS, max(BITS, PER_TEXT * texts.count()))
    counted = texts.select(F.explode(F.array_distinct(slots(counters))).alias("slot")).groupBy("slot").count()
    twice = counted.filter("count > 1").groupBy(F.expr(f"slot div {BITS}").alias("part")).agg(
        F.bitmap_construct_agg(F.col("slot") % BITS).alias("bits"))
    return Repeats(counters, twice.toArrow())


def possible(df: DataFrame, sketch: Repeats) -> DataFrame:
    """The rows of ``df`` whose ``text_key`` may stand more than once."""
    shared = df.sparkSession.sparkContext.broadcast(sketch)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = pa.array(shared.value.possible(batch.column(batch.num_columns - 1)).astype(bool))
            yield batch.select(range(batch.num_columns - 1)).filter(keep)

    return map_arrow(df.select("*", slots(sketch.counters)), work, df.schema)


def failures(docs: DataFrame) -> DataFrame:
    """``doc_id, part, mask`` of every document, ``mask`` with a bit for each of the filters A to E that it fails.

    Texts that certainly stand once are cleared by the sketch and never move. Only the others are grouped, by the
    whole text, for the smallest ``doc_id`` of each; groups are combined before the shuffle, so many copies cost little.
    """
    facts = stored(judged(docs), "filter-facts")
    sketch = repeats(facts.select("text_key"))
    text = F.coalesce("text", F.lit(""))
    whole = possible(docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.xxhash64(text).alias("text_key")), sketch)
    first = whole.groupBy("text").agg(F.min("doc_id").alias("doc_id"), F.first("text_key").alias("text_key")).select(
        "doc_id", "text_key").distinct()
    later = possible(facts.filter("doc_id is not null").select("doc_id", "text_key"), sketch).join(
        first, ["doc_id", "text_key"], "left_anti").distinct().withColumn("later", F.lit(1 << len(FILTERS)))
    return facts.join(later, ["doc_id", "text_key"], "left").select(
        "doc_id", "part", F.col("mask").bitwiseOR(F.coalesce("later", F.lit(0))).alias("mask"))


def orders() -> F.Column:
    """Every step of every order of the filters, with the bits of the filters before it and its own."""
    bit = {letter: 1 << i for i, letter in enumerate([*FILTERS, REPEATED])}
    steps = [f"struct('{''.join(order)}' as filter_order, {i + 1} as step, '{letter}' as letter, "
             f"{sum(bit[x] for x in order[:i])} as before, {bit[letter]} as own)"
             for order in permutations(bit) for i, letter in enumerate(order)]
    return F.expr(f"inline(array({', '.join(steps)}))")


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter keeps, removes and repeats at every step of every order, for each language.

    Columns: ``part`` (the language, empty for null), ``filter_order``, ``step``; of the documents in the part,
    ``kept`` after the step, ``removed`` by it, ``redundant`` (they fail its filter but were removed before),
    ``unique_fails`` (they fail no other filter), ``good_lost`` and ``toxic_lost`` (removed, and labelled so), and
    ``shapley``, what the filter removes summed over all orders.

    Documents are counted once for each set of filters they fail, and these counts are added up for the orders. Null
    texts count as empty and are copies of each other. Repeated rows count each; a row without an id is no copy. Labels
    that repeat an id count once, with the higher marks. Other columns are not read. An empty table gives no rows.
    """
    marks = labels.filter("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.coalesce(F.max((F.col("quality") == 1).cast("int")), F.lit(0)).alias("good"),
        F.coalesce(F.max((F.col("toxic") == 1).cast("int")), F.lit(0)).alias("toxic"))
    masks = failures(docs).join(marks, "doc_id", "left").groupBy("part", "mask").agg(
        F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
        F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))
    steps = masks.select("*", orders())
    fails, before = F.expr("mask & own <> 0"), F.expr("mask & before <> 0")
    total = lambda what, when: F.sum(F.when(when, F.col(what)).otherwise(0))
    return steps.groupBy("part", "filter_order", "step", "letter").agg(
        total("n", ~fails & ~before).alias("kept"), total("n", fails & ~before).alias("removed"),
        total("n", fails & before).alias("redundant"), total("n", F.expr("mask = own")).alias("unique_fails"),
        total("good", fails & ~before).alias("good_lost"), total("toxic", fails & ~before).alias("toxic_lost"),
    ).withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "letter"))).drop("letter")


def run_audit(spark: SparkSession, root: str) -> DataFrame:
    return audit(documents(spark, root), spark.read.parquet(f"{root.rstrip('/')}/labels.parquet"))
