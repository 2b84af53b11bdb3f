"""Approximate nearest neighbours on several shifted Hilbert curves through projected vectors."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.shared import best, blocks, embeddings, finite_vectors, map_arrow, matrix, stored, top_of_block
from carelake.session import ship_package

CURVES = 3
DIMENSIONS, BITS = 6, 8
SAMPLE = 1 << 16  # different vectors that the segments of the curves are fitted on
PROBES = 512  # queries whose true neighbours in the whole table measure the width of the windows
RECALL = 0.96  # share of these neighbours that the windows have to hold
ROWS, QUERIES = 4096, 4096  # candidates and queries of one block
SEGMENT, SEGMENTS = 128, 4096  # fewest vectors of a segment; most segments of a curve
STEPS = 4  # segments that a window is wide, to either side of the query, unless segments would get too small


def hilbert(points: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of points with whole coordinates below ``2**bits``, one column per dimension."""
    x = points.T.astype(np.int64).copy()
    for level in reversed(range(1, bits)):  # undo the flips and turns of each nested cube, from the largest
        low = (1 << level) - 1
        for axis in range(len(x)):
            flip = (x[axis] >> level & 1).astype(bool)
            swap = np.where(flip, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(flip, low, swap)
            if axis:
                x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    turn = np.zeros_like(x[0])
    for level in range(1, bits):
        turn ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for level in reversed(range(bits)):
        for axis in range(len(x)):
            key = key << 1 | x[axis] >> level & 1
    return key


@dataclass
class Curves:
    """The curves' projections and shifts, and the scale, fitted on a sample."""

    size: int  # components of a vector
    longest: float  # no vector is longer
    planes: np.ndarray = field(init=False)
    shifts: np.ndarray = field(init=False)
    scale: float = 1.0

    def __post_init__(self) -> None:
        rng = np.random.default_rng(11)
        self.planes = rng.standard_normal((CURVES, self.size + 1, DIMENSIONS)) / np.sqrt(self.size)
        self.shifts = rng.uniform(0.4, 0.6, (CURVES, 1, DIMENSIONS))

    def keys(self, v: np.ndarray, asking: bool) -> np.ndarray:
        """One key per curve and vector.

        Candidates get one more component that makes all of them equally long, and queries are stretched to the same
        length, so that the largest inner product belongs to the nearest point.
        """
        norm = np.linalg.norm(v, axis=1)
        if asking:
            v, rest = v * (self.longest / norm)[:, None], np.zeros(len(v))
        else:
            rest = np.sqrt(np.maximum(self.longest**2 - norm**2, 0))
        v = np.column_stack([v, np.zeros((len(v), self.size - v.shape[1])), rest])
        places = v @ self.planes / self.scale + self.shifts
        return np.stack([hilbert(np.clip(p * (1 << BITS), 0, (1 << BITS) - 1), BITS) for p in places])

    def fit(self, sample: np.ndarray) -> np.ndarray:
        """Sets the scale and returns the sample's sorted keys: what share of them is smaller tells a place on a curve."""
        self.scale = 6 * float(np.std(sample @ self.planes[0][:-1])) or 1.0
        return np.sort(self.keys(sample, False), axis=1)


def true_neighbours(candidates: DataFrame, ids: np.ndarray, v: np.ndarray, k: int) -> pa.Table:
    """``query_id, v`` of the ``k`` nearest candidates of a bounded number of queries, from one scan of the table."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                there = matrix(batch.column(1))
                size = min(v.shape[1], there.shape[1])
                found = top_of_block(v[:, :size] @ there[:, :size].T, ids, batch.column(0).to_numpy(), k)
                yield pa.RecordBatch.from_arrays(list(map(pa.array, found)), ["query_id", "vec_id", "score"])

    found = map_arrow(candidates.select("vec_id", "v"), work, "query_id long, vec_id long, score double")
    return candidates.select("vec_id", "v").join(F.broadcast(best(found, k)), "vec_id").select("query_id", "v").toArrow()


def window_width(curves: Curves, order: np.ndarray, candidates: DataFrame, asking: DataFrame, k: int, recall: float) -> float:
    """Share of the table, along a curve and to either side of a query, that holds ``recall`` of the true neighbours
    on at least one curve."""
    probes = asking.orderBy(F.xxhash64("vec_id", F.lit("probe")), "vec_id").limit(PROBES).select("vec_id", "v").toArrow()
    ids, v = probes.column(0).to_numpy(), matrix(probes.column(1))
    near = true_neighbours(candidates, ids, v, k)
    if not len(near):
        return 0.0
    by_id = np.argsort(ids)
    asked = by_id[np.searchsorted(ids[by_id], near.column(0).to_numpy())]
    pairs = zip(order, curves.keys(v, True), curves.keys(matrix(near.column(1)), False))
    apart = [np.abs(np.searchsorted(o, a)[asked] - np.searchsorted(o, t)) for o, a, t in pairs]
    return float(np.quantile(np.min(apart, axis=0), recall)) / order.shape[1]


def windows(n: int, width: float) -> tuple[int, int]:
    """How many segments a curve through ``n`` vectors has, and how many of them a window takes to either side."""
    most = min(SEGMENTS, blocks(n, SEGMENT))
    segments = most if width * most <= STEPS else max(1, int(STEPS / width))
    return segments, int(np.ceil(width * segments))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, recall: float = RECALL) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` largest inner products found for each query.

    Every vector lies on several Hilbert curves, each through another projection. A curve is cut into segments of
    about equal size, and a query meets the vectors of all segments within a window around its own place; what the
    windows find is scored exactly and merged. The windows are as wide as the true neighbours of a bounded number of
    queries need for ``recall``: narrow where vectors form clusters, and a large part of the table where they have no
    structure. An empty table, or one without queries, gives no rows; rows that repeat a ``vec_id`` are one candidate.

    Vectors that are null, zero, or hold null or non-finite components take no part. Of equal vectors, only the
    ``k + 1`` smallest ids can be among anyone's nearest, so no more are searched. Ties go to the smaller ``vec_id``.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    usable = finite_vectors(vectors.select("vec_id", F.col("embedding").alias("v"), is_query.alias("query")).filter(
        "vec_id is not null"), "v").filter(F.exists("v", lambda x: x != 0))
    length = F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    n, asked, size, longest = usable.agg(F.count("*"), F.count_if("query"), F.max(F.size("v")), F.sqrt(F.max(length))).first()
    if not asked:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    curves = Curves(size, longest)
    same = Window.partitionBy("v").orderBy("vec_id")
    candidates = stored(usable.withColumn("nth", F.row_number().over(same)).filter(F.col("nth") <= k + 1), "candidates")
    sample = candidates.filter("nth = 1").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("v").toArrow()
    order = curves.fit(matrix(sample.column(0)))
    width = window_width(curves, order, candidates, usable.filter("query"), k, recall)
    segments, reach = windows(n, width)
    cuts = [np.unique(o[np.arange(1, segments) * len(o) // segments]) for o in order]

    def placed(df: DataFrame, asking: bool) -> DataFrame:
        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys = curves.keys(matrix(batch.column(1)), asking) if len(batch) else np.empty((CURVES, 0))
                at = np.stack([np.searchsorted(c, row, "right") for c, row in zip(cuts, keys)], axis=1)
                places = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1) * CURVES, pa.int32()), pa.array(at.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), places], ["vec_id", "v", "places"])

        kind = df.schema["v"].dataType.simpleString()
        found = map_arrow(df.select("vec_id", "v"), work, f"vec_id long, v {kind}, places array<long>")
        return found.select("vec_id", "v", F.posexplode("places").alias("curve", "segment"))

    parts, groups = blocks(n, ROWS * segments), blocks(asked, QUERIES)
    every = lambda size: F.explode(F.sequence(F.lit(0), F.lit(size - 1)))
    spread = lambda size: F.pmod(F.hash("vec_id"), F.lit(size))
    rows = placed(candidates, False).withColumn("part", spread(parts)).withColumn("group", every(groups))
    window = F.sequence(F.greatest(F.col("segment") - reach, F.lit(0)), F.least(F.col("segment") + reach, F.lit(segments - 1)))
    asking = placed(usable.filter("query"), True).withColumn("segment", F.explode(window)).withColumn(
        "part", every(parts)).withColumn("group", spread(groups))

    def block(table: pa.Table) -> pa.Table:
        asks, ids, v = table.column("asks").to_numpy(), table.column("vec_id").to_numpy(), matrix(table.column("v"))
        found = (ids[:0], ids[:0], np.empty(0))
        if asks.any() and not asks.all():
            found = top_of_block(v[asks] @ v[~asks].T, ids[asks], ids[~asks], k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found)))

    both = rows.withColumn("asks", F.lit(False)).unionByName(asking.withColumn("asks", F.lit(True)))
    found = both.groupBy("curve", "segment", "part", "group").applyInArrow(block, "query_id long, vec_id long, score double")
    return best(found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")), k)


def run_nearest(spark: SparkSession, root: str) -> DataFrame:
    return nearest(embeddings(spark, root), F.col("vec_id") % 20 == 0)
