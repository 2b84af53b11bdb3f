"""Personal data in texts: fixed patterns, and patterns of surrounding words that are learnt from what those find."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carelake.llm.shared import documents, map_arrow, packed, stored

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
TOKEN = re.compile(r"(?<![^\s\"'<>()\[\]{},;])[^\s\"'<>()\[\]{},;0-9@]*+[0-9@][^\s\"'<>()\[\]{},;]*")

SUPPORT = 3  # different known instances that a pattern must have
SURE = 0.8  # confidence from which a pattern or an instance counts
SLOTS = 16  # parts of a group of equal texts when learnt spans are joined to it

SPANS = "array<struct<kind:string,start:int,end:int>>"


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(d // 5 + d * 2 % 10 for d in map(int, digits[-2::-2]))
    return total % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of local part, ``@`` and dotted domain, found from the ``@`` so that long words cost no more."""
    done = 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < m.start():
            yield start, m.end()
            done = m.end()


def addresses(text: str) -> Iterator[tuple[int, int]]:
    for m in DOTTED.finditer(text):
        parts = m[0].split(".")  # a match takes four parts at a time
        at = m.start()
        for i in range(0, len(parts) - 3, 4):
            four = parts[i:i + 4]
            end = at + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in four):
                yield at, end
            at = end + 1


def fixed_spans(text: str) -> list[tuple[str, int, int]]:
    """``kind, start, end`` in code points of everything the fixed patterns find, by start and then kind."""
    found = [("email", *s) for s in emails(text)] if "@" in text else []
    if DIGIT.search(text):
        found += [("ip", *s) for s in addresses(text)]
        for m in CARD.finditer(text):
            if m.end() - m.start() >= 14:
                digits = m[0].replace(" ", "").replace("-", "")
                if 14 <= len(digits) <= 19 and luhn(digits):
                    found.append(("card", m.start(), m.end()))
        if "+" in text:
            for m in PHONE.finditer(text):
                if 10 <= sum(map(str.isdecimal, m[0])) <= 15:
                    found.append(("phone", m.start(), m.end()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def mentions(text: str, known: list[tuple[str, int, int]]) -> list[dict]:
    """Known spans and other tokens that look like identifiers, each with the patterns of words around it.

    A pattern is the two words before the mention, lower-cased, with the number of words in the mention. It is null
    where fewer words stand close before the mention.
    """
    taken, out, last = [(s, e, k) for k, s, e in known], [], 0
    spans = list(taken)
    at = 0
    for m in TOKEN.finditer(text):
        if len(m[0]) < 5:
            continue
        while at < len(taken) and taken[at][1] <= m.start():
            at += 1
        if at == len(taken) or taken[at][0] >= m.end():
            spans.append((m.start(), m.end(), None))
    for start, end, kind in sorted(spans, key=lambda s: s[:2]):
        before = text[max(last, start - 80):start].lower().split()[-2:]
        pattern = f"{before[0]} {before[1]} {min(3, 1 + text.count(' ', start, end))}" if len(before) == 2 else None
        out.append({"kind": kind, "start": start, "end": end, "instance": text[start:end], "pattern": pattern})
    return out


MENTION = "array<struct<kind:string,start:int,end:int,instance:string,pattern:string>>"


def scanned(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, spans, mentions`` of every document; equal texts share their ``text_key``."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        mention = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                      ("instance", pa.string()), ("pattern", pa.string())]))
        for batch in batches:
            spans, around = [], []
            for t in batch.column(2):
                text = t.as_py() or ""
                found = fixed_spans(text)
                spans.append([{"kind": k, "start": s, "end": e} for k, s, e in found])
                around.append(mentions(text, found) if "@" in text or DIGIT.search(text) else [])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(spans, span),
                                              pa.array(around, mention)], ["doc_id", "text_key", "spans", "mentions"])

    keyed = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    return map_arrow(keyed, work, f"doc_id long, text_key long, spans {SPANS}, mentions {MENTION}")


def learnt_instances(edges: DataFrame, support: int = SUPPORT, sure: float = SURE) -> DataFrame:
    """``instance, kind`` that patterns of words discover, from ``instance, pattern, kind`` (kind null: unknown).

    Known instances start at 1. A pattern's confidence in a kind is the mean score of its different instances for
    that kind, as long as ``support`` known ones stand behind it; an instance's score is the chance that at least
    one of its sure patterns is right. What is found joins the known ones with the score that it was found with, and may
    make further patterns sure. This goes on until a round finds nothing new; every round is stored.
    """
    seeds = edges.filter("kind is not null").select("instance", "kind").distinct().withColumn("score", F.lit(1.0))
    graph = stored(edges.select("instance", "pattern").distinct(), "pattern-graph")
    size = graph.groupBy("pattern").agg(F.count("*").alias("n"))
    seeds = stored(seeds, "known-instances")
    found = []
    while True:
        known = reduce(DataFrame.unionByName, found, seeds)
        backed = graph.join(known, "instance").groupBy("pattern", "kind").agg(
            F.sum("score").alias("sum"), F.count("*").alias("backing"))
        trusted = backed.filter(F.col("backing") >= support).join(size, "pattern").select(
            "pattern", "kind", (F.col("sum") / F.col("n")).alias("trust")).filter(F.col("trust") >= sure)
        fresh = stored(graph.join(trusted, "pattern").join(known.select("instance"), "instance", "left_anti").groupBy(
            "instance", "kind").agg((1 - F.exp(F.sum(F.log(F.greatest(1 - F.col("trust"), F.lit(1e-6)))))).alias("score")).filter(
            F.col("score") >= sure), "found-instances")
        if fresh.isEmpty():
            break
        found.append(fresh)
    return reduce(DataFrame.unionByName, found, seeds.limit(0)).groupBy("instance").agg(
        F.max_by("kind", F.struct("score", "kind")).alias("kind"))


def learnt_spans(scans: DataFrame) -> DataFrame:
    """``text_key, learnt``: the spans that only learnt patterns find, for each different text that has any."""
    flat = scans.select("text_key", F.explode("mentions").alias("m")).select("text_key", "m.*")
    found = learnt_instances(flat.filter("pattern is not null").select("instance", "pattern", "kind"))
    hits = flat.filter("kind is null").drop("kind").join(found, "instance")
    return hits.groupBy("text_key").agg(F.array_sort(F.collect_set(F.struct("kind", "start", "end"))).alias("learnt"))


def with_learnt(rows: DataFrame, learnt: DataFrame) -> DataFrame:
    """``rows`` (``text_key, slot`` and others) with the spans learnt for their text, null where there are none.

    Very many rows may have the same text, so they lie in ``SLOTS`` parts and the spans, short rows, go to each part.
    """
    each = learnt.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(SLOTS - 1))))
    return rows.join(each, ["text_key", "slot"], "left")


def slot() -> F.Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS)).cast("int").alias("slot")


def listed(spans: str) -> F.Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def in_order(spans: F.Column) -> F.Column:
    place = lambda s: F.struct(s["start"].alias("start"), F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("nth"),
                               s["kind"].alias("kind"), s["end"].alias("end"))
    return F.array_sort(F.transform(spans, place))


def find(docs: DataFrame) -> DataFrame:
    """Personal data of every document: ``n_email, n_ip, n_card, n_phone`` and a digest of what fixed patterns find,
    ``n_learnt`` and ``spans`` with the learnt ones too.

    A null text counts as empty. Repeated rows each get their own result; an empty table gives an empty one.
    """
    scans = stored(scanned(docs), "personal-data")
    both = with_learnt(scans.select("doc_id", "text_key", "spans", slot()), learnt_spans(scans))
    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{k}')) as long) as n_{k}") for k in KINDS]
    every = in_order(F.concat("spans", F.coalesce("learnt", F.expr(f"cast(array() as {SPANS})"))))
    return both.select("doc_id", *counts, F.sha2(listed("spans"), 256).alias("base_sha256"), every.alias("every"),
                       F.coalesce(F.size("learnt"), F.lit(0)).cast("long").alias("n_learnt")).select(
        "doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", listed("every").alias("spans"), "n_learnt")


def masked(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with every span replaced by its kind; overlapping spans become one mask, named after the first."""
    out, done, open_until = [], 0, -1
    for kind, start, end in sorted(spans, key=lambda s: s[1]):
        if start >= open_until:
            out += [text[done:start], f"<{kind.upper()}>"]
        open_until = done = max(end, open_until)
    return "".join(out) + text[done:]


def mask(docs: DataFrame) -> DataFrame:
    """The documents with personal data masked in ``text`` and ``n_chars`` brought up to date.

    Learnt spans are joined by text; Spark broadcasts them if they are small.
    """
    learnt = stored(learnt_spans(stored(scanned(docs), "personal-data")), "learnt-spans")
    given = with_learnt(packed(docs, F.xxhash64("text").alias("text_key"), slot()), learnt).select("doc", "learnt")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for t, more in zip(batch.column(0).field("text"), batch.column(1)):
                text = t.as_py()
                spans = fixed_spans(text or "") + [(s["kind"], s["start"], s["end"]) for s in more.as_py() or []]
                texts.append(masked(text, spans) if spans else text)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc", "clean"])

    out = map_arrow(given, work, StructType([given.schema["doc"]]).add("clean", "string"))
    new = {"text": F.col("clean"), "n_chars": F.length("clean").cast("long")}
    return out.select(*(new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns))


def run_find(spark: SparkSession, root: str) -> DataFrame:
    return find(documents(spark, root))
