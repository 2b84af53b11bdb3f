"""Mixing document sources to target weights by weighted sampling without replacement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.shared import documents, packed, stored

WORD = r"[^\x20\x09-\x0D]+"
CYCLE = (5.0, 2.0, 1.0)  # weights of the sources in order, repeating
TOTAL = 1.5  # size of the mix as a share of the input
MOST = 2.0  # times that a source may be repeated
SLICE = 5000  # documents of one source that are put in order together, about


def words(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, cycle: tuple[float, ...] = CYCLE, total: float = TOTAL,
                   most: float = MOST) -> DataFrame:
    """``source, source_size, target`` from one row ``source, source_size, docs`` per source.

    Sources in code-point order, null last, weigh ``cycle`` in turn. They share ``total`` times all words by
    weight; no target passes ``most`` times its source's size, and what is over goes to the others by weight.
    That is the level L at which the sum of min(most * size, L * weight) meets the total: sources are taken in the
    order in which a rising level fills them. The windows run over one row per source, not over documents.
    """
    nth = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*map(F.lit, cycle)), (nth % len(cycle) + 1).cast("int"))
    cap = F.col("source_size") * F.lit(most)
    ranked = sizes.withColumn("weight", weight).withColumn("cap", cap).withColumn("fills", F.col("cap") / F.col("weight"))
    everything = Window.partitionBy()
    before = Window.orderBy("fills", F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everything) * F.lit(total) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    levelled = ranked.withColumn("level", level)
    final = F.max(F.when(F.col("level") <= F.col("fills"), F.col("level"))).over(everything)
    return levelled.withColumn("final", final).select(
        "source", "source_size", "docs",
        F.least("cap", F.coalesce(F.col("final") * F.col("weight"), "cap")).alias("target"))


def prose_weight() -> Column:
    """Quality weight of a document: 1 where the mean word is as long as in prose, a quarter elsewhere."""
    mean = F.length("text") / F.greatest(words(), F.lit(1))
    return F.when(mean.between(3, 15), 1.0).otherwise(0.25)


def drawn(docs: DataFrame, weight: Column | None = None, seed: int = 17) -> DataFrame:
    """``docs`` with their ``mix_size`` in words and ``mix_key``, an exponential draw divided by the quality weight.

    The draw is a hash of id, source and size, so reruns agree. A null weight, or one of zero or less, counts as
    almost zero.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "source", "mix_size"), 11) + 0.5) / float(1 << 53)
    heavy = F.greatest(F.coalesce(prose_weight() if weight is None else weight, F.lit(0.0)), F.lit(1e-9))
    return docs.withColumn("mix_size", words()).withColumn("mix_key", -F.log(uniform) / heavy)


def part_of(key: str, docs: str) -> Column:
    """The slice of the key range that a document falls into; slices follow the order of the keys."""
    return F.floor((1 - F.exp(-F.col(key))) * F.ceil(F.col(docs) / SLICE))


def cutoffs(draws: DataFrame) -> DataFrame:
    """One row per source: its target, complete epochs, and the last key that the fractional epoch takes.

    Words are summed per slice of the key range first; only the slice in which a source meets its target is put in
    order, so a source with a third of all documents is no single group.
    """
    targets = source_targets(draws.groupBy("source").agg(F.sum("mix_size").alias("source_size"),
                                                         F.count("*").alias("docs")))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("epochs", epochs.cast("long")).withColumn(
        "rest", F.col("target") - F.col("epochs") * F.col("source_size")).withColumnRenamed("source", "mix_source")
    same = F.col("source").eqNullSafe(F.col("mix_source"))
    placed = draws.select("source", "mix_size", "mix_key").join(F.broadcast(targets), same).filter(
        "rest > 0").withColumn("part", part_of("mix_key", "docs"))
    running = Window.partitionBy("mix_source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("mix_source", "part").agg(F.sum("mix_size").alias("words"), F.first("rest").alias("rest"))
    last = parts.withColumn("before", F.coalesce(F.sum("words").over(running), F.lit(0))).filter(
        "before < rest and before + words >= rest").select(F.col("mix_source").alias("s"), F.col("part").alias("p"), "before")
    within = placed.join(F.broadcast(last), F.col("mix_source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p")))
    order = Window.partitionBy("s").orderBy("mix_key").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    upto = F.col("before") + F.sum("mix_size").over(order)
    fits = within.withColumn("fits", upto - F.col("mix_size") / 2 <= F.col("rest"))
    ends = fits.groupBy("s").agg(F.first("p").alias("last_part"),
                                 F.coalesce(F.max(F.when(F.col("fits"), F.col("mix_key"))), F.lit(-1.0)).alias("last_key"))
    return targets.join(F.broadcast(ends), F.col("mix_source").eqNullSafe(F.col("s")), "left").select(
        "mix_source", "source_size", "docs", "target", "epochs", F.coalesce("last_part", F.lit(-1)).alias("last_part"),
        F.coalesce("last_key", F.lit(-1.0)).alias("last_key"))


def decided(draws: DataFrame, ends: DataFrame) -> DataFrame:
    """``draws`` with the columns of their source's cutoff and ``copies``, how often the mix takes the document."""
    part = part_of("mix_key", "docs")
    more = (part < F.col("last_part")) | ((part == F.col("last_part")) & (F.col("mix_key") <= F.col("last_key")))
    joined = draws.join(F.broadcast(ends), F.col("source").eqNullSafe(F.col("mix_source")))
    return joined.withColumn("copies", F.col("epochs") + more.cast("long"))


def mix(docs: DataFrame) -> DataFrame:
    """``doc_id, size, source_size, target, copies, taken``: how many words of each document the mix takes.

    A target above its source's size takes every document once per complete epoch. The rest of it is sampled:
    documents are taken whole, in order of their keys, as long as that brings the words nearer to the target.
    Documents with a null or empty text have size 0. A null source is a source of its own. Rows that repeat another
    in id, source and size share its draw. An empty table gives an empty result.
    """
    draws = stored(drawn(docs.select("doc_id", "text", "source")).select("doc_id", "source", "mix_size", "mix_key"), "draws")
    return decided(draws, cutoffs(draws)).select(
        "doc_id", F.col("mix_size").alias("size"), "source_size", "target", "copies",
        (F.col("copies") * F.col("mix_size")).alias("taken"))


def mixed(docs: DataFrame, number: str | None = None) -> DataFrame:
    """The documents of the mix, each as often as it is taken. Only narrow rows are shuffled, never texts.

    The column ``number``, if one is named, counts the rows of each document from 1 and replaces one of that name. Other
    columns stay, whatever their names. Null and empty texts have no words and stay only as part of complete epochs.
    Repeated rows are taken alike, texts of any length are taken whole, and an empty table gives an empty result.
    """
    ends = cutoffs(stored(drawn(docs.select("doc_id", "text", "source")).select("doc_id", "source", "mix_size", "mix_key"), "draws"))
    taken = decided(drawn(packed(docs, "doc_id", "text", "source")), ends).filter("copies > 0")
    rows = taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("nth"))
    kept = [F.col(f"doc.`{c}`") for c in docs.columns if c != number]
    return rows.select(*kept, *([F.col("nth").alias(number)] if number else []))


def run_mix(spark: SparkSession, root: str) -> DataFrame:
    return mix(documents(spark, root))
