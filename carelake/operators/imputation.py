"""Filling missing lab means from the most similar patients.

Patients are compared on the tests that both of them have, so every combination of present tests is a space of its
own. In each, patients lie in blocks of near ones. From the blocks' bounds it is known which blocks can hold a
patient's nearest neighbours; only these meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carelake.session import checkpoint_dir, ship_package
from carelake.sources.tables import Tables, once

TESTS = ("HbA1c", "Creatinine", "BUN", "WBC", "Hemoglobin")
BLOCK = 1024  # patients of a block, about
CUTS = 255  # most places where a test's values are cut, for each combination of tests


def lab_means(labs: DataFrame, tests=TESTS) -> DataFrame:
    """``patient_id, v``: each patient's mean result of every test, null where there is none; no patient without any."""
    rows = once(labs.where(F.col("test_name").isin(*tests) & F.col("result_numeric").isNotNull()), "lab_results",
                "patient_id", "test_name", "result_numeric")
    means = [F.avg(F.when(F.col("test_name") == t, F.col("result_numeric"))) for t in tests]
    return rows.groupBy("patient_id").agg(F.array(*means).alias("v"))


def _values(column) -> np.ndarray:
    """A column of lists of equal length as a matrix, NaN where null."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return flat.reshape(len(column), -1) if len(column) else np.empty((0, 0))


def _pattern(size: int):
    """A bit for every test that is present."""
    return sum(F.when(F.col("v")[i].isNotNull(), 1 << i).otherwise(0) for i in range(size))


def in_blocks(means: DataFrame, size: int, block: int = BLOCK) -> DataFrame:
    """The patients with ``pattern``, the tests they have, and ``place``, their block.

    Each test is cut at quantiles of the patients with the same pattern, into as many parts as give blocks of about
    ``block`` patients. Where many patients share a part, as with equal values, a hash of the id splits it further.
    """
    ship_package(means.sparkSession)
    rows = means.withColumn("pattern", _pattern(size))
    shares = [i / (CUTS + 1) for i in range(1, CUTS + 1)]
    fitted = rows.groupBy("pattern").agg(
        F.count("*").alias("n"), *[F.percentile_approx(F.col("v")[i], shares, 2000).alias(f"q{i}") for i in range(size)]).collect()
    cuts = {}
    for r in fitted:
        own = [i for i in range(size) if r.pattern >> i & 1]
        parts = min(CUTS + 1, int(np.ceil((r.n / block) ** (1 / len(own)))))
        cuts[r.pattern] = [(i, np.array(r[f"q{i}"])[np.arange(1, parts) * (CUTS + 1) // parts - 1]) for i in own]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v, pattern = _values(batch.column(1)), batch.column(2).to_numpy()
            cell = np.zeros(len(v), np.int64)
            for p in np.unique(pattern):
                mine = np.flatnonzero(pattern == p)
                for i, at in cuts[p]:
                    cell[mine] = cell[mine] * (CUTS + 1) + np.searchsorted(at, v[mine, i])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell)], ["patient_id", "v", "pattern", "cell"])

    celled = rows.select("patient_id", "v", "pattern").mapInArrow(place, "patient_id string, v array<double>, pattern int, cell long")
    full = celled.groupBy("pattern", "cell").agg(F.ceil(F.count("*") / (2 * block)).alias("parts"))
    part = F.pmod(F.xxhash64("patient_id"), F.col("parts"))
    return celled.join(full, ["pattern", "cell"]).select(
        "patient_id", "v", "pattern", F.xxhash64("pattern", "cell", part).alias("place"))


class Bounds:
    """For every block: its pattern, how many patients it holds, and the least and greatest value of each test."""

    def __init__(self, rows: pa.Table):
        self.place, self.pattern, self.count = (rows.column(c).to_numpy() for c in ("place", "pattern", "count"))
        self.low, self.high = _values(rows.column("low")), _values(rows.column("high"))

    def near(self, i: int, test: int, k: int) -> np.ndarray:
        """The blocks that can hold one of the ``k`` nearest donors of ``test`` for a patient of block ``i``.

        The nearest blocks that hold ``k`` donors for certain tell how far the ``k``-th can be at most; blocks that begin
        beyond that are left out.
        """
        size = self.low.shape[1]
        shared = self.pattern & self.pattern[i]
        use = np.flatnonzero((self.pattern >> test & 1 == 1) & (shared > 0))
        if not len(use):
            return use
        both = (shared[use, None] >> np.arange(size) & 1).astype(bool)
        gap = np.where(both, np.maximum(0, np.maximum(self.low[use] - self.high[i], self.low[i] - self.high[use])), 0)
        far = np.where(both, np.maximum(self.high[use] - self.low[i], self.high[i] - self.low[use]), 0)
        scale = size / both.sum(1)
        least, most = scale * (gap**2).sum(1), scale * (far**2).sum(1)
        order = np.argsort(most)
        enough = np.searchsorted(np.cumsum(self.count[use][order]), k)
        reach = most[order[enough]] if enough < len(order) else np.inf
        return use[least <= reach * (1 + 1e-9)]

    def edges(self, x: np.ndarray, i: int, use: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances of the rows ``x`` of block ``i`` to the nearest and the farthest point of the blocks ``use``."""
        size = self.low.shape[1]
        shared = self.pattern[use] & self.pattern[i]
        least, most = np.zeros((len(x), len(use))), np.zeros((len(x), len(use)))
        for test in range(size):
            both = np.flatnonzero(shared >> test & 1)
            below, above = self.low[use[both], test] - x[:, test, None], x[:, test, None] - self.high[use[both], test]
            least[:, both] += np.maximum(0, np.maximum(below, above)) ** 2
            most[:, both] += np.minimum(below, above) ** 2
        scale = size / (shared[:, None] >> np.arange(size) & 1).sum(1)
        return least * scale, most * scale


def nearest_of_block(table: pa.Table, k: int, donors: bool) -> pa.Table:
    """What the rows that ask find in one block, as ``ASK`` rows with the ``k``-th distance, or as ``FOUND`` rows."""
    table = table.take(pc.sort_indices(table.column("patient_id"), null_placement="at_start"))  # ties go to smaller ids
    asks = table.column("test").is_valid().to_numpy(zero_copy_only=False)
    asking, asked = table.filter(pa.array(asks)), table.filter(pa.array(~asks))
    v = _values(table.column("v"))
    x, y, tests = v[asks], v[~asks], asking.column("test").to_numpy().astype(int)
    known = ~np.isnan(y).all(0) if len(y) else np.zeros(v.shape[1], bool)  # patients of a block have the same tests
    row, other, far = [], [], []
    for start in range(0, len(x) if len(y) else 0, 512):
        part = x[start:start + 512]
        total, shared = np.zeros((len(part), len(y))), (~np.isnan(part) & known).sum(1)
        for i in np.flatnonzero(known):
            total += np.where(np.isnan(part[:, i, None]), 0, (part[:, i, None] - y[:, i]) ** 2)
        n = min(k, len(y))
        near, who = np.nonzero(total <= np.partition(total, n - 1)[:, n - 1, None])
        order = np.lexsort((who, total[near, who], near))
        near, who = near[order], who[order]
        first = np.arange(len(near)) - np.searchsorted(near, near) < n
        near, who = near[first], who[first]
        row.append(near + start)
        other.append(who)
        far.append(np.sqrt(total[near, who] * (v.shape[1] / shared[near])))
    row, other, far = (np.concatenate([*c, np.empty(0, kind)]) for c, kind in ((row, int), (other, int), (far, float)))
    if donors:
        return pa.table({"patient_id": asking.column("patient_id").take(pa.array(row)), "test": pa.array(tests[row], pa.int32()),
                         "donor": asked.column("patient_id").take(pa.array(other)), "distance": far, "value": y[other, tests[row]]})
    reach = np.full(len(x), np.inf)
    if len(y) >= k:
        reach = far.reshape(-1, k)[:, -1]
    return asking.select(["patient_id", "v", "place", "test"]).append_column("reach", pa.array(reach))


ASK = "patient_id string, v array<double>, place long, test int, reach double"
FOUND = "patient_id string, test int, donor string, distance double, value double"


def nearest_donors(rows: DataFrame, size: int, k: int) -> DataFrame:
    """``patient_id, test, donor, distance, value, nth``: the ``k`` nearest donors of each missing value of :func:`in_blocks` rows.

    A patient first asks one close block, which tells how far the ``k``-th donor can be at most, and then every block that
    begins within that distance. So the result is exact. The blocks' bounds reach the executors whole, one short row each.
    """
    edge = lambda f: F.array(*[f(F.col("v")[i]) for i in range(size)])
    blocks = rows.groupBy("place", "pattern").agg(F.count("*").alias("count"), edge(F.min).alias("low"), edge(F.max).alias("high"))
    bounds = rows.sparkSession.sparkContext.broadcast(Bounds(blocks.toArrow()))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        b = bounds.value
        at, near = {p: i for i, p in enumerate(b.place.tolist())}, {}
        for batch in batches:
            v, place, test, reach = _values(batch.column(1)), *(batch.column(c).to_numpy(zero_copy_only=False) for c in (2, 3, 4))
            order = np.lexsort((test, place))
            for mine in np.split(order, np.flatnonzero(np.diff(place[order]) | np.diff(test[order])) + 1) if len(order) else []:
                i, t = at[place[mine[0]]], int(test[mine[0]])
                if (i, t) not in near:
                    near = {(i, t): b.near(i, t, k)}  # rows come block by block
                use = near[i, t]
                for part in np.array_split(mine, -(-len(mine) * len(use) // 1_000_000)) if len(use) else []:
                    least, most = b.edges(v[part], i, use)
                    if np.isnan(reach[part[0]]):
                        row, to = np.arange(len(part)), np.where(b.count[use] >= k, most, np.inf).argmin(1)
                    else:
                        row, to = np.nonzero(least <= reach[part, None] ** 2 * (1 + 1e-9))
                    yield pa.RecordBatch.from_arrays([*batch.take(pa.array(part[row])).columns, pa.array(b.place[use[to]])],
                                                     [*batch.schema.names, "asked"])

    def meet(asks: DataFrame, donors: bool) -> DataFrame:
        sent = asks.repartition("place").sortWithinPartitions("place", "test").mapInArrow(choose, ASK + ", asked long").checkpoint()
        parts = sent.groupBy("asked").agg(F.ceil(F.count("*") / (16 * BLOCK)).cast("int").alias("parts"))
        asking = sent.join(parts, "asked").withColumn("part", F.pmod(F.xxhash64("patient_id"), "parts").cast("int")).drop("parts", "reach")
        asked = rows.select("patient_id", "v", "place").join(parts.withColumnRenamed("asked", "place"), "place").select(
            F.col("place").alias("asked"), "patient_id", "v", "place", F.lit(None).cast("int").alias("test"),
            F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
        return asking.unionByName(asked).groupBy("asked", "part").applyInArrow(
            lambda t: nearest_of_block(t, k, donors), FOUND if donors else ASK)

    missing = F.filter(F.sequence(F.lit(0), F.lit(size - 1)), lambda i: F.get("v", i).isNull())
    asks = rows.select("patient_id", "v", "place", F.explode(missing).alias("test"), F.lit(float("nan")).alias("reach"))
    found = meet(meet(asks, False), True)
    order = Window.partitionBy("patient_id", "test").orderBy("distance", "donor")
    return found.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= k)


def impute_from_neighbours(means: DataFrame, size: int, k: int = 5, block: int = BLOCK) -> DataFrame:
    """``means`` with every missing value set to the mean of the ``k`` nearest patients that have the test.

    The distance is Euclidean over the tests that both patients have, times the root of all tests over these; patients
    that share none take no part, and ties go to the smaller id. A value stays null if nobody can give it.
    """
    checkpoint_dir(means.sparkSession)
    rows = in_blocks(means, size, block).checkpoint()
    filled = nearest_donors(rows, size, k).groupBy("patient_id").agg(
        F.array(*[F.avg(F.when(F.col("test") == i, F.col("value"))) for i in range(size)]).alias("fill"))
    return rows.select("patient_id", "v").join(filled, "patient_id", "left").select(
        "patient_id", F.array(*[F.coalesce(F.col("v")[i], F.col("fill")[i]) for i in range(size)]).alias("v"))


def run_knn_impute_labs(spark: SparkSession, root: str, tests=TESTS, k: int = 5) -> DataFrame:
    filled = impute_from_neighbours(lab_means(Tables(spark, root).lab_results, tests), len(tests), k)
    return filled.select("patient_id", *[F.col("v")[i].alias(t.lower()) for i, t in enumerate(tests)])
