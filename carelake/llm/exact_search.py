"""Exact top-k search over integer vectors by term-at-a-time accumulation."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.shared import best, blocks, embeddings, finite_vectors, matrix, top_of_block
from carelake.session import ship_package

SCALE = 256
ROWS = 8192  # candidates of one block
QUERIES = 2048  # queries of one block
STRIP = 256  # candidates whose scores are added up together, so that they stay in the processor's cache


def accumulate(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products, one term after another: each term's postings are weighted and added to dense score arrays.

    The sums are whole numbers, held as doubles; vectors are small enough for these to be exact up to 2**53.
    """
    scores = np.zeros((len(rows), len(queries)))
    for at in range(0, len(rows), STRIP):
        strip, part = scores[at:at + STRIP], rows[at:at + STRIP]
        for term in range(min(rows.shape[1], queries.shape[1])):
            weights = queries[:, term]
            posting = np.flatnonzero(part[:, term])
            if len(posting) == len(part):
                strip += part[:, term, None] * weights
            elif len(posting):
                strip[posting] += part[posting, term, None] * weights
    return scores.T


def search(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` highest inner products over all other rows.

    Components are scaled to ``floor(256 * x)``. Rows and queries meet in blocks of bounded size; each block returns
    its ``k`` best per query, and these are merged. Ties go to the smaller ``vec_id``. Vectors that are null or hold
    null or non-finite components take no part; rows that repeat an id are separate candidates, but none for a query
    of that id. Fewer than ``k`` candidates give all of them, an empty table nothing.
    """
    ship_package(vectors.sparkSession)
    usable = finite_vectors(vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v"),
                                           is_query.alias("query")).filter("vec_id is not null"), "v")
    whole = usable.withColumn("v", F.transform("v", lambda x: F.floor(x * SCALE).cast("double")))
    n, asked = whole.agg(F.count("*"), F.count_if("query")).first()
    spread = lambda what, size: F.pmod(F.xxhash64("vec_id", F.lit(what)), F.lit(blocks(size, ROWS if what else QUERIES)))
    every = lambda size: F.explode(F.sequence(F.lit(0), F.lit(size - 1)).cast("array<long>"))
    rows = whole.select(spread(1, n).alias("rows"), every(blocks(asked, QUERIES)).alias("queries"), "vec_id", "v",
                        F.lit(False).alias("asks"))
    asking = whole.filter("query").select(every(blocks(n, ROWS)).alias("rows"), spread(0, asked).alias("queries"),
                                          "vec_id", "v", F.lit(True).alias("asks"))

    def block(table: pa.Table) -> pa.Table:
        asks, ids, v = table.column("asks").to_numpy(), table.column("vec_id").to_numpy(), matrix(table.column("v"))
        found = (ids[:0], ids[:0], ids[:0])
        if asks.any() and not asks.all():
            found = top_of_block(accumulate(v[asks], v[~asks]), ids[asks], ids[~asks], k)
        return pa.table({"query_id": found[0], "vec_id": found[1], "score": found[2].astype(np.int64)})

    found = rows.union(asking).groupBy("rows", "queries").applyInArrow(block, "query_id long, vec_id long, score long")
    return best(found, k)


def run_search(spark: SparkSession, root: str) -> DataFrame:
    return search(embeddings(spark, root), F.col("vec_id") % 50 == 0)
