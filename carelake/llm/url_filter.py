"""URL filters: a blocked Bloom filter passes possible matches of listed URLs on to an exact join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
HASHES = 4  # bits that one entry sets in its block of 64
MOST_BLOCKS = 1 << 17  # the filter never passes 1 MB; a longer list only lets more candidates reach the join

RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block"))


def host_of(url: str = "url") -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: str = "url") -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def block_of(entry: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(entry), F.lit(blocks)).cast("int")


def bits_of(entry: str) -> Column:
    """The bits of its block that an entry sets, each from six bits of a second hash."""
    second, bits = F.xxhash64(F.lit(1), entry), F.lit(0).cast("long")
    for i in range(HASHES):
        place = F.shiftrightunsigned(second, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return bits


def bloom(entries: DataFrame, blocks: int) -> DataFrame:
    """One row with the filter: an array of ``blocks`` 64-bit words, for the column ``entry``."""
    filled = entries.groupBy(block_of("entry", blocks).alias("block")).agg(F.bit_or(bits_of("entry")).alias("bits"))
    every = entries.sparkSession.range(blocks).join(F.broadcast(filled), F.col("id") == F.col("block"), "left")
    words = F.array_sort(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits"))))
    return every.agg(F.transform(words, lambda w: w["bits"]).alias("filter"))


def judge(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every page by the list ``host, path, action``.

    A rule fits its host and all subdomains, for paths that start with its own; the longest one wins, and of equally
    long ones that with the longer host. A page that no rule fits is allowed. Each different URL is looked up once:
    its host and the domains above it, joined with the starts of its path, are tried against the Bloom filter, and
    only what passes meets the list in an exact join. A null URL, or one without ``://``, has an empty host and path.
    """
    listed = rules.select(F.concat("host", "path").alias("entry"), F.length("host").alias("of_host"),
                          F.length("path").alias("of_path"), F.col("action").alias("verdict")).dropDuplicates(["entry"])
    count, lengths = listed.agg(F.count("*"), F.collect_set("of_path")).first()
    size = min(MOST_BLOCKS, max(16, count // 4))
    found = pages.select("page_id", host_of().alias("host"), path_of().alias("path"))
    above = F.expr("transform(sequence(1, size(split(host, '[.]'))), i -> substring_index(host, '.', -i))")
    starts = F.array(*(F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in sorted(lengths) or [0]))
    domains = found.select("host", "path").distinct().withColumn("domain", F.explode(above))
    tried = domains.withColumn("start", F.explode(F.array_compact(starts))).select(
        "host", "path", F.concat("domain", "start").alias("entry"))
    word = F.element_at(bloom(listed, size).scalar(), block_of("entry", size) + 1)
    passed = tried.filter(word.bitwiseAND(bits_of("entry")) == bits_of("entry"))
    fits = passed.join(listed, "entry").groupBy("host", "path").agg(
        F.max(F.struct(F.length("entry").alias("n"), "of_host", F.col("entry").alias("rule"), "verdict")).alias("best"))
    return found.join(fits, ["host", "path"], "left").select(
        "page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit("allow")).alias("verdict"))


def run_judge(spark: SparkSession, root: str) -> DataFrame:
    pages = spark.read.parquet(f"{root.rstrip('/')}/pages.parquet")
    return judge(pages, spark.createDataFrame(RULES, "host string, path string, action string"))
