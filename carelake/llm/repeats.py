"""Removal of long strings that occur more than once, found on Burrows-Wheeler transforms of the texts around them."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.shared import blocks, documents, map_arrow, stored
from carelake.session import ship_package

LENGTH = 400  # bytes of a string that may occur only once
PLACE = 20  # bits of a position within one stretch
STRETCH = (1 << PLACE) - 1  # bytes that are hashed together
BATCH = 1 << 19  # bytes of the extracts that one transform is built on, about
LARGEST = 4096  # extracts of one anchor that a transform may hold
EVERY = 8  # rows between two stored rows of character counts

BASE = 0x9E3779B97F4A7C15
ALL = (1 << 64) - 1


class Hashes:
    """Hashes of any substring of a stretch of bytes, from sums over its prefixes."""

    def __init__(self, size: int = STRETCH + 1):
        table = np.random.default_rng(3).integers(0, 1 << 63, 256, dtype=np.uint64)
        self.table = table * np.uint64(2) + np.uint64(1)
        self.up, self.down = (np.multiply.accumulate(np.r_[np.uint64(1), np.full(size, np.uint64(b), np.uint64)])
                              for b in (BASE, pow(BASE, -1, 1 << 64)))

    def load(self, data: np.ndarray) -> None:
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.table[data] * self.up[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        h = (self.sums[end] - self.sums[start]) * (self.down[:len(self.sums)][start])
        h ^= h >> np.uint64(29)
        h *= np.uint64(0xBF58476D1CE4E5B9)
        return h ^ h >> np.uint64(32)


def sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values, from running minima of fixed blocks in both directions."""
    padded = np.concatenate([x, np.full(-len(x) % width, np.uint64(ALL))]).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    back = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(x) - width + 1
    return np.minimum(back[:n], ahead[width - 1:width - 1 + n])


def anchored(texts: list[bytes], hashes: Hashes, length: int) -> tuple[np.ndarray, ...]:
    """``text, start, size, anchor, content``: extracts that together hold every string of ``length`` bytes once.

    Each such string has an anchor: of all its substrings half as long, the one with the smallest hash, the first of
    equal ones. Neighbouring strings with the same anchor form an extract. Equal strings have equal anchors, whatever
    surrounds them, so they can only lie in extracts with the same anchor hash.
    """
    half, out, waiting, total = length // 2, [], [], 0

    def flush() -> None:
        data = np.frombuffer(b"".join(w[2] for w in waiting), np.uint8)
        sizes = np.array([len(w[2]) for w in waiting])
        offsets = np.cumsum(sizes) - sizes
        hashes.load(data)
        n = len(data) - half + 1
        ranked = hashes.of(slice(0, n), slice(half, None)) >> np.uint64(PLACE) << np.uint64(PLACE) | np.arange(n, dtype=np.uint64)
        place = (sliding_minimum(ranked, length - half + 1) & np.uint64(STRETCH)).astype(np.int64)
        count = sizes - length + 1
        piece = np.repeat(np.arange(len(sizes)), count)
        start = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + offsets[piece]
        new = np.flatnonzero(np.r_[True, (np.diff(place[start]) != 0) | (np.diff(piece) != 0)])
        last = np.r_[new[1:], len(start)] - 1
        first, end, anchor = start[new], start[last] + length, place[start[new]]
        which = piece[new]
        out.append((np.array([w[0] for w in waiting])[which], first - offsets[which] + np.array([w[1] for w in waiting])[which],
                    end - first, hashes.of(anchor, anchor + half).view(np.int64), hashes.of(first, end).view(np.int64)))

    for i, text in enumerate(texts):
        for at in range(0, max(len(text) - length + 1, 0), STRETCH - length):
            part = text[at:at + STRETCH - 1]
            if total + len(part) > STRETCH:
                flush()
                waiting, total = [], 0
            waiting.append((i, at, part))
            total += len(part)
    if waiting:
        flush()
    return tuple(map(np.concatenate, zip(*out))) if out else (np.empty(0, np.int64),) * 5


def suffix_order(s: np.ndarray, length: int) -> np.ndarray:
    """Suffixes of ``s`` in order of their first ``length`` symbols, by doubling the sorted length."""
    n, done = len(s), 8
    padded = np.concatenate([s.astype(np.uint64), np.zeros(done, np.uint64)])
    key = np.zeros(n, np.uint64)
    for i in range(done):
        key = key << np.uint64(8) | padded[i:i + n]
    while True:
        order = np.argsort(key)
        if done >= length:
            return order
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.r_[1, np.diff(key[order]) != 0])
        key = rank * (n + 1)
        key[:n - done] += rank[done:] if done < n else 0
        done *= 2


def equal_prefixes(s: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order of ``s`` and, for each of its rows, the number of the class that shares ``length`` symbols.

    Rows are parted breadth first on the Burrows-Wheeler transform. Where the suffixes of two neighbouring rows have
    exactly ``l`` symbols in common, putting any symbol before both gives rows with ``l + 1`` in common; counts of the
    symbol above the border tell where they are. So borders come up by increasing common prefix, starting with
    different first symbols, and the search stops at ``length``. Symbol 0 parts texts and is never put before.
    """
    s = s.astype(np.uint8) if s.max() < 256 else s
    order, n = suffix_order(s, length), len(s)
    before = np.where(order > 0, s[order - 1], 0).astype(np.int64)
    kinds = int(s.max()) + 1
    sizes = np.bincount(s, minlength=kinds)
    first = np.cumsum(sizes) - sizes
    per_block = np.bincount(np.arange(n) // EVERY * kinds + before, minlength=(n // EVERY + 1) * kinds).reshape(-1, kinds)
    above = np.zeros((len(per_block) + 1, kinds), np.int32)
    np.cumsum(per_block, axis=0, out=above[1:])
    border = np.zeros(n + 1, bool)
    fresh = np.unique(np.r_[first, n])
    border[fresh] = True
    for _ in range(1, length):
        found = []
        for at in range(0, len(fresh), 1 << 15):
            rows = fresh[at:at + (1 << 15)]
            counts = above[rows // EVERY]
            for i in range(EVERY - 1):
                there = rows // EVERY * EVERY + i
                use = np.flatnonzero(there < rows)
                counts[use, before[there[use]]] += 1
            moved = (counts[:, 1:] + first[1:]).ravel()
            moved = moved[~border[moved]]
            border[moved] = True
            found.append(np.unique(moved))
        fresh = np.concatenate(found) if found else fresh[:0]
        if not len(fresh):
            break
    return order, np.cumsum(border[:n])


def repeated_runs(extracts: list[bytes], copies: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """``extract, start, end`` of the stretches of single extracts that are covered by strings occurring elsewhere."""
    data = np.frombuffer(b"\0".join(extracts) + b"\0", np.uint8)
    sizes = np.array([len(e) for e in extracts])
    ends = np.cumsum(sizes + 1) - 1
    used, s = np.unique(data, return_inverse=True)
    s = s + 1
    s[ends] = 0
    order, group = equal_prefixes(s, length)
    which = np.searchsorted(ends, order)
    starts = ends[which] - order >= length
    rows, which = order[starts], which[starts]
    group = group[starts]
    hit = (np.bincount(group, copies[which])[group] > 1) & (copies[which] == 1)
    at = np.sort(rows[hit])
    new = np.flatnonzero(np.r_[True, np.diff(at) > 1]) if len(at) else np.empty(0, int)
    last = np.r_[new[1:], len(at)] - 1 if len(at) else new
    which = np.searchsorted(ends, at[new])
    begin = ends[which] - sizes[which]
    return which, at[new] - begin, at[last] - begin + length


def extracts_of(keyed: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes of the ``wanted`` extracts, cut from their texts.

    The texts are taken with the same columns as in :func:`remove`, so that Spark shuffles them once for both.
    """
    lists = wanted.groupBy("key").agg(F.collect_list(F.struct("anchor", "copies", "kinds", "start", "size")).alias("cuts"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_pylist()
            seen = []
            for key, text, cuts in zip(keys, batch.column(2).cast(pa.binary()), batch.column(3)):
                text = text.as_py()
                seen += [(c["anchor"], c["copies"], c["kinds"], key, c["start"], text[c["start"]:c["start"] + c["size"]])
                         for c in cuts.as_py()]
            kinds = [pa.int64()] * 5 + [pa.binary()]
            columns = zip(*seen) if seen else [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, kinds)],
                                             ["anchor", "copies", "kinds", "key", "start", "data"])

    joined = keyed.join(lists.hint("shuffle_hash"), "key").select("key", "doc_id", "text", "cuts")
    return map_arrow(joined, work, "anchor long, copies long, kinds long, key long, start long, data binary")


def spans_by_transform(extracts: DataFrame, parts: int, length: int) -> DataFrame:
    def work(table: pa.Table) -> pa.Table:
        copies, keys, starts = (table.column(c).to_numpy() for c in ("copies", "key", "start"))
        which, first, last = repeated_runs(table.column("data").to_pylist(), copies, length)
        return pa.table({"key": keys[which], "first": starts[which] + first, "last": starts[which] + last})

    return extracts.groupBy(F.pmod("anchor", F.lit(parts)).alias("part")).applyInArrow(work, "key long, first long, last long")


def spans_by_count(extracts: DataFrame, length: int) -> DataFrame:
    """The same spans for anchors with too many extracts for one task: every string is hashed and counted by Spark."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = Hashes()
        for batch in batches:
            for copies, key, start, data in zip(*(batch.column(c).to_pylist() for c in ("copies", "key", "start", "data"))):
                hashes.load(np.frombuffer(data, np.uint8))
                h = hashes.of(slice(0, len(data) - length + 1), slice(length, None)).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(h), *(pa.array(np.full(len(h), v)) for v in (copies, key)), pa.array(start + np.arange(len(h)))],
                    ["string", "copies", "key", "first"])

    strings = map_arrow(extracts.drop("kinds"), work, "string long, copies long, key long, first long")
    many = strings.groupBy("string").agg(F.sum("copies").alias("all")).filter(F.col("all") > 1)
    return strings.filter("copies = 1").join(many, "string").select("key", "first", (F.col("first") + length).alias("last"))


def repeated_spans(keyed: DataFrame, length: int = LENGTH) -> DataFrame:
    """``key, first, last``: byte ranges covered by strings of ``length`` bytes that also start elsewhere.

    Extracts are compared by anchor. One that occurs several times as a whole is covered as a whole, which needs no
    more than counts. Where an anchor has different extracts, those that occur once are searched for shared strings.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = Hashes()
        for batch in batches:
            texts = [t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()]
            text, start, size, anchor, content = anchored(texts, hashes, length)
            keys = batch.column(0).to_numpy()[text.astype(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (keys, start, size, anchor, content)],
                                             ["key", "start", "size", "anchor", "content"])

    found = stored(map_arrow(keyed.select("key", "text"), work, "key long, start long, size long, anchor long, content long"),
                   "extracts")
    different = found.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), *(F.first(c).alias(c) for c in ("key", "start", "size")))  # any one of equal extracts
    whole = found.join(different.filter("copies > 1").select("anchor", "content"), ["anchor", "content"]).select(
        "key", F.col("start").alias("first"), (F.col("start") + F.col("size")).alias("last"))
    open_anchors = different.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("copies").alias("least")).filter(
        "kinds > 1 and least = 1").drop("least")
    wanted = stored(different.join(open_anchors, "anchor").select("anchor", "copies", "kinds", "key", "start", "size"), "open-extracts")
    size = wanted.filter(F.col("kinds") <= LARGEST).agg(F.sum("size")).first()[0] or 0
    extracts = extracts_of(keyed, wanted)
    spans = whole.unionByName(spans_by_transform(extracts.filter(F.col("kinds") <= LARGEST), blocks(size, BATCH), length))
    if wanted.filter(F.col("kinds") > LARGEST).isEmpty():
        return spans
    return spans.unionByName(spans_by_count(extracts.filter(F.col("kinds") > LARGEST), length))


def without(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """What is left of the text without the spans, and how many separate runs they form."""
    kept, done, runs = [], 0, 0
    for first, last in sorted(spans):
        if first > done or not runs:
            kept.append(text[done:first])
            runs += 1
        done = max(done, last)
    return b"".join(kept) + text[done:], runs


def remove(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, text`` of every document.

    Every byte is removed that lies in a string of ``length`` bytes which also starts anywhere else, in the same
    document or another; all copies go. Null texts count as empty, repeated rows as copies of each other. ``text`` is
    what remains, without the characters that a cut goes through; the digest is of all remaining bytes. Texts of any
    length are searched whole, other columns are not read, and an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.col("doc_id").cast("long"), "text")
    spans = repeated_spans(keyed, length).groupBy("key").agg(F.collect_set(F.struct("first", "last")).alias("spans"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, kept, runs = [], [], []
            for text, spans in zip(batch.column(1).cast(pa.binary()), batch.column(2)):
                text = text.as_py() or b""
                left, n = without(text, [(s["first"], s["last"]) for s in spans.as_py() or []])
                size.append(len(text))
                kept.append(left)
                runs.append(n)
            removed = [n - len(k) for n, k in zip(size, kept)]
            columns = {"doc_id": batch.column(0), "n_bytes": pa.array(size, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                       "n_spans": pa.array(runs, pa.int64()),
                       "kept_sha256": pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string())}
            columns["text"] = pa.array([k.decode("utf-8", "ignore") for k in kept], pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    joined = keyed.join(spans.hint("shuffle_hash"), "key", "left").select("doc_id", "text", "spans")
    return map_arrow(joined, work, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, text string")


def run_remove(spark: SparkSession, root: str) -> DataFrame:
    return remove(documents(spark, root))
