"""Steps that several corpus operators share: stored intermediate tables, components, blocked top-k search."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carelake.session import checkpoint_dir, ship_package


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def embeddings(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared checkpoint folder and read back, so that later steps never recompute it."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def packed(docs: DataFrame, *needed: str) -> DataFrame:
    """The whole rows as one column ``doc`` beside the ``needed`` ones, so that no other column's name can clash."""
    return docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"), *needed)


def map_arrow(df: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
              schema: str | StructType) -> DataFrame:
    ship_package(df.sparkSession)
    return df.mapInArrow(work, schema)


def min_labels(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest index reachable from each of ``n`` nodes over the links ``a[i]``-``b[i]``, in memory."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a``-``b``; the component is its smallest node.

    Alternates two steps until the links stop changing: every node hands its smallest neighbour to its larger
    neighbours, then to its smaller ones. Links end as stars around the smallest node, after a number of rounds
    that grows with the logarithm of the longest chain. Minima are combined before the shuffle, so a node with
    very many neighbours is no hot group, and the links are stored each round.
    """
    def star(edges: DataFrame, larger: bool) -> DataFrame:
        if larger:
            near = edges.union(edges.select("b", "a")).toDF("u", "v")
        else:
            near = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        low = near.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        joined = near.join(low, "u")
        if larger:
            return joined.filter("v > u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()
        moved = joined.select(F.col("v").alias("a"), F.col("m").alias("b"))
        return moved.union(low.select("u", "m")).filter("a <> b").distinct()

    def mark(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = stored(links.select("a", "b").filter("a <> b").distinct(), "links")
    before = mark(edges)
    while before[0]:
        edges = stored(star(star(edges, True), False), "links")
        after = mark(edges)
        if after == before:
            break
        before = after
    return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def blocks(count: int, size: int) -> int:
    return max(1, math.ceil(count / size))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of numeric lists as a two-dimensional array; shorter lists end in zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(column), int(lengths.max(initial=0))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def finite_vectors(df: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is set, not empty, and free of null, NaN and infinite components."""
    bad = F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return df.filter(F.col(column).isNotNull() & (F.size(column) > 0) & ~bad)


def top_of_block(scores: np.ndarray, queries: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """``query, id, score`` of each row's ``k`` highest scores, ties to smaller ids; a query's own id takes no part."""
    own = queries[:, None] == ids
    n = scores.shape[1]
    ranked = np.where(own, -np.inf, scores)
    bar = np.partition(ranked, n - min(k, n), axis=1)[:, n - min(k, n)]
    q, x = np.nonzero((ranked >= bar[:, None]) & ~own)
    order = np.lexsort((ids[x], -ranked[q, x], q))
    q, x = q[order], x[order]
    first = np.r_[0, np.flatnonzero(np.diff(q)) + 1] if len(q) else np.empty(0, int)
    nth = np.arange(len(q)) - np.repeat(first, np.diff(np.r_[first, len(q)]))
    q, x = q[nth < k], x[nth < k]
    return queries[q], ids[x], scores[q, x]


def best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best ``score`` of each query over all blocks, ties to the smaller ``vec_id``, ranked from 1."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
