"""Near-duplicate documents by SimHash fingerprints, linked through a self-join of their binary trie."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.shared import components, documents, map_arrow, min_labels, stored

SEED = 42
SUBTREE = 8192  # distinct fingerprints that one task's subtree holds on average
FRONTIER = 1 << 21  # node pairs that a task extends at once


def fingerprint(text: bytes | None, shingle: int) -> int:
    """64-bit SimHash of the word shingles of a UTF-8 text; 0 when it has no word."""
    words = (text or b"").lower().split()  # on bytes: A-Z only, ASCII white space only
    if not words:
        return 0
    if len(words) < shingle:
        grams, n = [b" ".join(words)], 1
    else:
        grams, n = map(b" ".join, zip(*(words[i:] for i in range(shingle)))), len(words) - shingle + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(SEED)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 14):
        bits = np.unpackbits(hashes[i:i + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint16)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id, fp`` of every document; a null text counts as empty."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            fp = pa.array([fingerprint(t.as_py(), shingle) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), fp], ["doc_id", "fp"])

    return map_arrow(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), work,
                     "doc_id long, fp long")


def close_pairs(x: np.ndarray, y: np.ndarray, budget: int, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of two sorted uint64 arrays at most ``budget`` bits apart, by descending both tries together.

    A trie node is a range of a sorted array. Every pair of nodes carries the bits in which their prefixes differ
    and is dropped once they exceed the budget. ``same``: both are one array; each pair then comes once.
    """
    if not len(x) or not len(y):
        return
    todo = [(63, np.array([[0], [len(x)], [0], [len(y)], [0]]))]
    while todo:
        bit, f = todo.pop()
        if f.shape[1] > FRONTIER:
            half = f.shape[1] // 2
            todo += [(bit, f[:, :half]), (bit, f[:, half:])]
            continue
        xl, xh, yl, yh, _ = f
        single = (xh - xl == 1) & (yh - yl == 1)
        if bit < 0 or single.all():
            a, b = xl, yl
            near = np.bitwise_count(x[a] ^ y[b]) <= budget
            if same:
                near &= a < b
            yield a[near], b[near]
            continue
        if single.any():
            todo.append((-1, f[:, single]))
            xl, xh, yl, yh, _ = f = f[:, ~single]
        one = np.uint64(1 << bit)
        keep = np.uint64((2**64 - 1) ^ ((1 << bit) - 1))
        xm = np.clip(np.searchsorted(x, (x[xl] | one) & keep), xl, xh)
        ym = np.clip(np.searchsorted(y, (y[yl] | one) & keep), yl, yh)
        parts = []
        for lo, hi, left, right, differ in ((xl, xm, yl, ym, 0), (xm, xh, ym, yh, 0), (xl, xm, ym, yh, 1),
                                            (xm, xh, yl, ym, 1)):
            ok = (lo < hi) & (left < right) & (f[4] + differ <= budget)
            if same:
                ok &= lo <= left
            parts.append(np.stack([lo[ok], hi[ok], left[ok], right[ok], f[4][ok] + differ]))
        f = np.concatenate(parts, axis=1)
        if f.shape[1]:
            todo.append((bit - 1, f))


def subtree_links(table: pa.Table, budget: int) -> pa.Table:
    """Links inside one subtree and between it and its neighbours, as a spanning set: at most one per fingerprint."""
    own = table.column("own").to_numpy()
    order = np.lexsort((table.column("fp").to_numpy().view(np.uint64), ~own))
    fp, rep = table.column("fp").to_numpy().view(np.uint64)[order], table.column("rep").to_numpy()[order]
    n, k = len(fp), int(own.sum())
    label = np.arange(n)
    for same, y, shift in ((True, fp[:k], 0), (False, fp[k:], k)):
        for a, b in close_pairs(fp[:k], y, budget, same):
            label = min_labels(np.concatenate([a, np.arange(n)]), np.concatenate([b + shift, label]), n)
    linked = np.flatnonzero(label != np.arange(n))
    return pa.table({"a": rep[linked], "b": rep[label[linked]]}, pa.schema([("a", pa.int64()), ("b", pa.int64())]))


def fingerprint_links(nodes: DataFrame, budget: int, subtree: int = SUBTREE) -> DataFrame:
    """Links ``a, b`` between the ``rep`` of distinct fingerprints ``fp`` that differ in at most ``budget`` bits.

    The top levels of the trie are spread over Spark: a subtree holds about ``subtree`` fingerprints, and each
    fingerprint also visits the subtrees whose prefix differs from its own within the budget. The trie reads the
    most evenly set bits first, so many fingerprints around one text still fall into different subtrees.
    """
    bits = [F.sum(F.shiftrightunsigned("fp", i).bitwiseAND(F.lit(1))).alias(f"b{i}") for i in range(64)]
    n, *ones = nodes.agg(F.count("*"), *bits).first()
    depth = min(24, max(0, math.ceil(math.log2(max(n, 1) / subtree))))
    top = sorted(range(64), key=lambda i: abs(2 * (ones[i] or 0) - n))[:depth]
    prefix = F.lit(0).cast("long")
    for level, i in enumerate(top):
        prefix = prefix + F.shiftleft(F.shiftrightunsigned("fp", i).bitwiseAND(F.lit(1)), level)
    masks = [sum(1 << i for i in c) for size in range(budget + 1) for c in combinations(range(depth), size)]
    visits = (nodes.withColumn("prefix", prefix)
              .withColumn("mask", F.explode(F.expr(f"array({', '.join(f'{m}L' for m in masks)})")))
              .withColumn("subtree", F.col("prefix").bitwiseXOR(F.col("mask")))
              .filter("subtree <= prefix")
              .select("subtree", "fp", "rep", (F.col("mask") == 0).alias("own")))
    return visits.groupBy("subtree").applyInArrow(lambda t: subtree_links(t, budget), "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, budget: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document.

    Documents whose fingerprints differ in at most ``budget`` bits are linked; the component is the smallest
    ``doc_id`` reachable over links. Equal fingerprints meet as one node, so a large group of copies costs one
    row. Documents without words share fingerprint zero. A row with a null ``doc_id`` takes the component of the
    other documents it is linked to, or null. An empty table gives an empty result.
    """
    fps = stored(fingerprints(docs, shingle), "fingerprints")
    nodes = fps.groupBy("fp").agg(F.min("doc_id").alias("rep"))
    joined = components(fingerprint_links(nodes.filter("rep is not null"), budget))
    groups = nodes.join(joined, nodes.rep == joined.node, "left").select(
        "fp", F.coalesce("component", "rep").alias("component_id"))
    return fps.join(groups, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def first_of_each_group(docs: DataFrame, shingle: int = 3, budget: int = 2) -> DataFrame:
    """The documents without near duplicates: of each group the one with the smallest ``doc_id`` stays.

    Rows that repeat the ``doc_id`` that stays are reduced to one; rows without an id stay.
    """
    keep = near_duplicates(docs, shingle, budget).filter("doc_id = component_id").select("doc_id").distinct()
    kept = docs.filter("doc_id is not null").join(keep, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.select(docs.columns).unionByName(docs.filter("doc_id is null"))


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return near_duplicates(documents(spark, root))
