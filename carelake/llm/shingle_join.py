"""Documents linked by the Jaccard similarity of their word shingles, found by counting common inverted lists."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.shared import blocks, components, documents, map_arrow, stored

SHINGLE = 5
MISSING = 5  # similar sets of n shingles differ in n / MISSING of them at most: a similarity of 0.8
LOW = 3 << 61  # shingles with a hash below this, three eighths of all, are looked up in the first pass
BUCKET = 1 << 21  # of these shingles in one task, about
BLOCK = 1 << 21  # shingles of the documents that one search indexes, about
IDS = 1 << 21  # most ids that are broadcast, 16 MB

FACTORS = np.random.default_rng(7).integers(0, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: bytes | None, width: int) -> np.ndarray:
    """Sorted hashes of the different shingles of a text; one for all its words if there are fewer than ``width``."""
    words = (text or b"").lower().split()  # on bytes: A-Z only, ASCII white space only
    if not words:
        return np.empty(0, np.uint64)
    one = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    h = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        h += one[i:len(words) - width + 1 + i] * FACTORS[i]
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    return np.unique(h ^ h >> np.uint64(32))


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, n, key, check, low``: the size of each set, two hashes of the whole set, and its low shingles."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, low, keys = [], [], []
            for text in batch.column(1).cast(pa.binary()):
                found = shingles(text.as_py(), width)
                n.append(len(found))
                low.append(found[:np.searchsorted(found, np.uint64(LOW))].tobytes())
                keys.append(xxhash.xxh3_128_digest(found.tobytes()))
            key = np.frombuffer(b"".join(keys), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(key[:, 0]), pa.array(key[:, 1]), pa.array(low, pa.binary())],
                ["doc_id", "n", "key", "check", "low"])

    return map_arrow(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), work,
                     "doc_id long, n long, key long, check long, low binary")


def lone_shingles(sets: DataFrame) -> DataFrame:
    """``key, lone``: how many low shingles of each set no other set has.

    Shingles are dealt to tasks by hash. Those that several sets of one batch share are known to be common there and
    are sent on only once, so a passage that very many documents hold makes no large group. The counts go back to as
    many tasks, packed by the one that adds up a set.
    """
    total = sets.agg(F.sum(F.length("low"))).first()[0] or 0
    count = blocks(total // 8, BUCKET)
    span = LOW >> 24

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, first = np.unique(batch.column(0).to_numpy(), return_index=True)
            low = batch.column(1).take(pa.array(first))
            found = np.frombuffer(b"".join(low.to_pylist()), np.uint64)
            owner = np.repeat(np.arange(len(keys)), np.array([len(x) for x in low.to_pylist()], np.int64) // 8)
            order = np.argsort(found, kind="stable")
            new = np.r_[True, np.diff(found[order]) != 0][:len(found)]
            size = np.diff(np.r_[np.flatnonzero(new), len(found)])
            order, common = order[new], size > 1
            owner = np.where(common, len(keys), owner[order])
            many = xxhash.xxh64_intdigest(keys.tobytes(), 1) >> 1
            keys = np.r_[keys, np.int64(many)]
            place = (found[order] >> np.uint64(24)) * np.uint64(count)
            bucket, code = (place // np.uint64(span)).astype(np.int32), (place % np.uint64(span) >> np.uint64(7)).astype(np.uint32)
            order = np.lexsort((owner, bucket))
            bucket, code, owner = bucket[order], code[order], owner[order]
            edges = np.r_[np.flatnonzero(np.r_[True, np.diff(bucket) != 0][:len(bucket)]), len(bucket)]
            rows = []
            for a, b in zip(edges[:-1], edges[1:]):
                who, times = np.unique(owner[a:b], return_counts=True)
                rows.append((int(bucket[a]), keys[who].tobytes(), times.astype(np.int32).tobytes(), code[a:b].tobytes()))
            columns = zip(("bucket", "keys", "times", "codes"), (pa.int32(), *[pa.binary()] * 3), range(4))
            yield pa.RecordBatch.from_pydict({c: pa.array([r[i] for r in rows], kind) for c, kind, i in columns})

    def judge(table: pa.Table) -> pa.Table:
        joined = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
        code, key = joined("codes", np.uint32), np.repeat(joined("keys", np.int64), joined("times", np.int32))
        order = np.argsort(code, kind="stable")
        code, key = code[order], key[order]
        edges = np.flatnonzero(np.r_[True, np.diff(code) != 0])
        least, most = np.minimum.reduceat(key, edges), np.maximum.reduceat(key, edges)
        keys, lone = np.unique(least[least == most], return_counts=True)
        home = (keys.view(np.uint64) >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)
        order = np.argsort(home, kind="stable")
        homes, first = np.unique(home[order], return_index=True)
        packed = lambda x: pa.array([part.tobytes() for part in np.split(x[order], first[1:])][:len(homes)], pa.binary())
        return pa.table({"home": homes.astype(np.int64), "keys": packed(keys), "times": packed(lone.astype(np.int32))})

    def add(table: pa.Table) -> pa.Table:
        joined = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
        keys, at = np.unique(joined("keys", np.int64), return_inverse=True)
        return pa.table({"key": keys, "lone": np.bincount(at, joined("times", np.int32)).astype(np.int64)})

    dealt = map_arrow(sets.select("key", "low"), deal, "bucket int, keys binary, times binary, codes binary")
    counted = dealt.groupBy("bucket").applyInArrow(judge, "home long, keys binary, times binary")
    return counted.groupBy("home").applyInArrow(add, "key long, lone long")


def full_sets(docs: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """``rep, n, shingles`` of the documents ``ids``."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(t.as_py(), width).view(np.int64) for t in batch.column(1).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(f) for f in found], pa.int64()),
                                              pa.array(found, pa.list_(pa.int64()))], ["rep", "n", "shingles"])

    wanted = F.broadcast(ids) if ids.count() <= IDS else ids
    texts = docs.select(F.col("doc_id").cast("long").alias("rep"), F.col("text").cast("string")).join(wanted, "rep", "left_semi")
    return map_arrow(texts, work, "rep long, n long, shingles array<long>")


def rare_shingles(sets: DataFrame) -> DataFrame:
    """``rep, weight, rare``: of each set, the rarest shingles, of which it shares at least one with any similar set.

    Two similar sets lack at most a fifth of each other, so the rarest fifth of a set and one more cannot all be
    missing. Sets with so many shingles of their own drop out. ``weight`` is how often others have a set's shingles.
    """
    each = sets.select("rep", "n", F.explode("shingles").alias("shingle"))
    known = each.join(each.groupBy("shingle").count().filter("count > 1"), "shingle")
    ranked = known.groupBy("rep", "n").agg(F.sum("count").alias("weight"),
                                           F.array_sort(F.collect_list(F.struct("count", "shingle"))).alias("common"))
    more = F.expr(f"cast(n div {MISSING} + 1 - (n - size(common)) as int)")
    return ranked.filter(more > 0).select("rep", "weight", F.slice(F.col("common.shingle"), F.lit(1), more).alias("rare"))


def search(index: tuple[np.ndarray, np.ndarray], sizes: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """Positions of the indexed sets that are similar to the set ``asked``.

    ``index`` holds all shingles in order and, beside them, the set each is from: one sorted list for every shingle. A
    similar set stands on ``need`` of the lists. The longest ones are left aside; the short ones are merged, and only
    sets found there often enough are looked up in the long ones by binary search.
    """
    values, owners = index
    first, last = np.searchsorted(values, asked, "left"), np.searchsorted(values, asked, "right")
    order = np.argsort(last - first, kind="stable")
    first, last = first[order], last[order]
    need = len(asked) - len(asked) // MISSING
    aside = min(need - 1, int(need / (0.01 * np.log2(max(2, last[-1] - first[-1])) + 1)))
    short = len(asked) - aside
    merged = np.sort(np.concatenate([owners[a:b] for a, b in zip(first[:short], last[:short])]), kind="stable")
    starts = np.flatnonzero(np.r_[True, np.diff(merged) != 0][:len(merged)])
    times = np.diff(np.r_[starts, len(merged)])
    likely = times >= need - aside
    found, times = merged[starts[likely]], times[likely]
    for i, (a, b) in enumerate(zip(first[short:], last[short:])):
        if not len(found):
            break
        at = np.minimum(np.searchsorted(owners[a:b], found), b - a - 1) if b > a else None
        times = times + (owners[a:b][at] == found) if b > a else times
        hopeful = times + (aside - i - 1) >= need
        found, times = found[hopeful], times[hopeful]
    return found[MISSING * times >= (MISSING - 1) * (len(asked) + sizes[found] - times)]


def block_links(table: pa.Table) -> pa.Table:
    """Links ``a, b`` from the asking sets of a block to the others: one for each group that is not linked yet."""
    asks = table.column("asks").to_numpy()
    reps, near = table.column("rep").to_numpy(), table.column("near").to_numpy()
    sets = table.column("shingles").combine_chunks()
    starts, values = sets.offsets.to_numpy(), sets.values.to_numpy()
    of = lambda i: values[starts[i]:starts[i + 1]]
    there = np.flatnonzero(~asks)
    sizes = np.diff(starts)[there]
    owners = np.repeat(np.arange(len(there)), sizes)
    stock = np.concatenate([of(i) for i in there]) if len(there) else np.empty(0, np.int64)
    order = np.argsort(stock, kind="stable")
    index = stock[order], owners[order]
    group = np.where(near[there], len(there), np.arange(len(there)))
    links = []
    for i in np.flatnonzero(asks) if len(there) else []:
        found = search(index, sizes, of(i))
        groups, one = np.unique(group[found], return_index=True)
        links += [(reps[i], reps[there[x]]) for x in found[one] if reps[i] != reps[there[x]]]
        if len(groups) > 1:
            group[np.isin(group, groups)] = groups[-1]
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def similar_links(sets: DataFrame) -> DataFrame:
    """Links ``a, b`` between similar ``sets``, enough of them to connect all that are connected.

    Sets that share a rare shingle, directly or over others, form a cluster. Every set of a cluster meets its centre
    first, the one whose shingles are most common. What is similar to the centre is connected already; only the rest
    search the cluster. Sets that lie too close to the centre to be similar to any of these are left out: the distance
    is a metric. Large clusters are cut into blocks, so that no task holds one whole.
    """
    rare = stored(rare_shingles(sets), "rare-shingles")
    each = rare.select("rep", F.explode("rare").alias("shingle"))
    lists = each.groupBy("shingle").agg(F.min("rep").alias("low"), F.max("rep").alias("high")).filter("low < high")
    clusters = stored(components(each.join(lists, "shingle").select(F.col("rep").alias("a"), F.col("low").alias("b"))), "clusters")
    placed = rare.select("rep", "weight").join(clusters, F.col("rep") == F.col("node")).select("rep", "weight", F.col("component").alias("cluster"))
    centres = placed.groupBy("cluster").agg(F.max_by("rep", F.struct("weight", "rep")).alias("centre"))
    chosen = centres.join(sets, F.col("rep") == F.col("centre")).select("cluster", "centre", F.col("n").alias("m"), F.col("shingles").alias("core"))
    met = sets.join(placed, "rep").join(chosen, "cluster").withColumn("both", F.size(F.array_intersect("shingles", "core")))
    met = stored(met.select("cluster", "rep", "centre", "n", "shingles", (1 - F.col("both") / (F.col("n") + F.col("m") - F.col("both"))).alias("apart"),
                            F.expr(f"{MISSING} * both >= {MISSING - 1} * (n + m - both)").alias("near")), "met-centres")
    rest = met.groupBy("cluster").agg(
        F.count("*").alias("members"), F.sum("n").alias("all"), F.sum(F.when(~F.col("near"), F.col("n"))).alias("open"),
        F.min(F.when(~F.col("near"), F.col("apart"))).alias("closest")).filter("open > 0 and members > 2")
    block = lambda size: F.ceil(F.col(size) / BLOCK).cast("int")
    searched = met.join(rest, "cluster").withColumn("rows", block("open")).withColumn("columns", block("all"))
    own = lambda count: F.pmod(F.hash("rep"), F.col(count))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    what = ["cluster", "rep", "shingles", "near"]
    asking = searched.filter("not near").select(*what, F.lit(True).alias("asks"), own("rows").alias("row"), every("columns").alias("column"))
    asked = searched.filter(F.col("apart") >= F.col("closest") - 1 / MISSING - 1e-9).select(
        *what, F.lit(False).alias("asks"), every("rows").alias("row"), own("columns").alias("column"))
    place = F.struct("cluster", "row", "column").alias("place")  # as one value, or all blocks of a cluster share a task
    found = asking.unionByName(asked).groupBy(place).applyInArrow(block_links, "a long, b long")
    return found.unionByName(met.filter("near and rep <> centre").select(F.col("rep").alias("a"), F.col("centre").alias("b")))


def similar_documents(docs: DataFrame, width: int = SHINGLE) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document.

    A document's set holds its different shingles of ``width`` lower-cased words (A-Z only), or all its words as one
    if there are fewer. Documents are linked if their sets have 80% of their union in common; the component is the
    smallest ``doc_id`` reachable over links. No link is lost: a first pass drops the documents in which more than a
    fifth of the shingles stand nowhere else, and the others are searched exactly.

    Texts that are null or have no word have an empty set and are linked with nothing. Equal sets meet as one, so many
    copies cost little. Rows that repeat an id are one document to the links; a row without an id takes the component
    of its equals, or null. Texts of any length are read whole, other columns are not read, and an empty table gives
    an empty result.
    """
    sets = stored(shingle_sets(docs, width), "shingle-sets")
    same = sets.filter("n > 0").groupBy("key", "check").agg(F.min("doc_id").alias("rep"), F.max("n").alias("n"))
    lone = lone_shingles(sets.filter("n > 0"))
    ids = stored(same.filter("rep is not null").join(lone, "key", "left").filter(
        F.coalesce("lone", F.lit(0)) * MISSING <= F.col("n")).select("rep").distinct(), "shingle-ids")
    joined = components(similar_links(stored(full_sets(docs, ids, width), "full-sets")))
    groups = same.join(joined, F.col("rep") == F.col("node"), "left").select(
        "key", "check", F.coalesce("component", "rep").alias("component"))
    return sets.drop("low").join(groups, ["key", "check"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def run_similar(spark: SparkSession, root: str) -> DataFrame:
    return similar_documents(documents(spark, root))
