"""Clinical text as Spark jobs over the notes table: entities, negation, lifestyle flags,
diagnosis-code suggestions, sections, summaries, digests, risk factors and auto-coding.

All matching runs JVM-side with Java regular expressions inside the projection.
Match offsets are rebuilt from ``split`` (the text between matches) and
``regexp_extract_all`` (the matches): the start of match i is the length of
pieces 0..i plus matches 0..i-1, in code points. Lexicons are parameters.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.common import rdiv
from carelake.operators.text_lexicons import (
    ENTITY_LEXICON,
    FINDING_CUES,
    ICD_CODEBOOK,
    LIFESTYLE_PATTERNS,
    NEGATION_CUES,
    RISK_RULES,
    RISK_TERMS,
    SECTION_HEADINGS,
)
from carelake.session import input_dir, ship_package
from carelake.sources.tables import Tables, once

FLAGS = "(?iU)"  # ignore case, Unicode word classes (as in Python's re on text)
ENTITY_KEYS = [("condition", "conditions"), ("drug", "medications"), ("test", "tests"), ("severity", "severity")]


def _text(col: str = "clinical_text") -> Column:
    return F.coalesce(F.col(col), F.lit(""))


def letter_first(pattern: str) -> str:
    """The same pattern, but it looks at a word's first letter before the word boundary, which takes far longer to test."""
    words = re.fullmatch(r"\\b\(\?:([^()\[\]]+)\)\\b", pattern)
    if words and all(re.match(r"[A-Za-z](?![?*{])", w) for w in words[1].split("|")):
        return f"(?=[{''.join(sorted({w[0].lower() for w in words[1].split('|')}))}]){pattern}"
    return pattern


def matches(text: Column, pattern: str) -> Column:
    """All non-overlapping matches of a case-blind pattern, in order (empty for empty text)."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(FLAGS + letter_first(pattern)), F.lit(0)), F.array().cast("array<string>"))


SPAN_TYPE = "array<struct<s: int, e: int, t: string>>"
TEXT_SQL = "coalesce(clinical_text, '')"


def sql_literal(value: str) -> str:
    """A Spark SQL string literal (backslashes and quotes escaped)."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def spans(text_sql: str, pattern: str) -> Column:
    """Matches with code-point offsets: array<struct<s: int, e: int, t: string>>.

    One ``aggregate`` pass walks (piece length, match) pairs and carries the
    running offset, so the regex work is done once per row. The expression is
    written as SQL text: building it takes one parser call instead of many.
    """
    p = sql_literal(FLAGS + letter_first(pattern))
    return F.expr(
        f"IF(NOT {text_sql} RLIKE {p}, CAST(array() AS {SPAN_TYPE}), "
        f"aggregate(filter(arrays_zip(transform(split({text_sql}, {p}, -1), x -> length(x)), "
        f"coalesce(regexp_extract_all({text_sql}, {p}, 0), array())), z -> z['1'] IS NOT NULL), "
        f"named_struct('pos', 0, 'out', CAST(array() AS {SPAN_TYPE})), "
        f"(acc, z) -> named_struct('pos', acc.pos + z['0'] + length(z['1']), 'out', concat(acc.out, array(named_struct("
        f"'s', acc.pos + z['0'], 'e', acc.pos + z['0'] + length(z['1']), 't', z['1'])))), acc -> acc.out))")


def cue_spans(text_sql: str, cues=NEGATION_CUES) -> Column:
    """Every occurrence of every cue (overlapping cues kept, e.g. 'no' inside 'no evidence of')."""
    return F.flatten(F.array(*[spans(text_sql, r"\b(?:" + c.replace(" ", r"\s+") + r")\b") for c in cues]))


def _notes(notes: DataFrame, *cols: str) -> DataFrame:
    """The note rows to analyse, spread over at least as many tasks as the cluster has cores.

    Text work is CPU-bound per row, so it runs on the scanned rows; exact
    copies are removed afterwards on the small results (``_once``) instead of
    shuffling whole note texts. A source with fewer splits than cores is
    repartitioned first so every core gets notes.
    """
    n = notes.select("note_id", "clinical_text", *cols)
    cores = n.sparkSession.sparkContext.defaultParallelism
    if n.rdd.getNumPartitions() < cores:
        n = n.repartition(cores)
    return n


def _once(df: DataFrame, *key: str) -> DataFrame:
    """Results of copied notes once (copies share their note id and give equal results)."""
    return df.dropDuplicates(list(key) or ["note_id"])


def _distinct_lower(arr: Column) -> Column:
    return F.array_sort(F.array_distinct(F.transform(arr, lambda x: F.lower(x))))


# ---------------------------------------------------------------- entities

def entity_arrays(text: Column, lexicon=ENTITY_LEXICON) -> dict:
    out = {}
    for cat, key in ENTITY_KEYS:
        pats = [p for c, p in lexicon if c == cat]
        found = F.flatten(F.array(*[matches(text, p) for p in pats])) if pats else F.array().cast("array<string>")
        out[key] = _distinct_lower(found)
    return out


def extract_entities(notes: DataFrame, lexicon=ENTITY_LEXICON) -> DataFrame:
    """Distinct lower-cased condition, drug, test and severity mentions per note."""
    n = _notes(notes)
    ents = entity_arrays(_text(), lexicon)
    out = n.select("note_id", *[v.alias(k) for k, v in ents.items()])
    out = out.select("*", F.to_json(F.struct(*[F.col(k) for _, k in ENTITY_KEYS])).alias("entities_json"),
                     F.lit(True).alias("nlp_processed"))
    return _once(out)


def negated_findings(notes: DataFrame, lexicon=ENTITY_LEXICON, cues=NEGATION_CUES, window: int = 60) -> DataFrame:
    """Condition mentions split into negated (start within ``window`` after a cue) and affirmed."""
    n = _notes(notes)
    conds = F.flatten(F.array(*[spans(TEXT_SQL, p) for c, p in lexicon if c == "condition"]))
    with_cues = n.select("note_id", conds.alias("m"), cue_spans(TEXT_SQL, cues).alias("c"))
    def negated(m):
        return F.exists(F.col("c"), lambda c: (c["s"] <= m["s"]) & (m["s"] <= c["e"] + window))

    tagged = F.transform(F.col("m"), lambda m: F.struct(m["t"].alias("t"), negated(m).alias("neg")))
    return _once(with_cues.select(
        "note_id",
        _distinct_lower(F.transform(F.filter(tagged, lambda x: x["neg"]), lambda x: x["t"])).alias("negated"),
        _distinct_lower(F.transform(F.filter(tagged, lambda x: ~x["neg"]), lambda x: x["t"])).alias("affirmed")))


def lifestyle_flags(notes: DataFrame, patterns=LIFESTYLE_PATTERNS) -> DataFrame:
    """Eight keyword flags per note (whole words, case ignored, no negation handling)."""
    n = _notes(notes)
    return _once(n.select("note_id", *[F.coalesce(_text().rlike(FLAGS + r"\b(?:" + p + r")\b"), F.lit(False)).alias(k)
                                       for k, p in patterns.items()]))


# ---------------------------------------------------------------- code suggestions

def _keyword(kw: str) -> str:
    return r"\b\Q" + kw + r"\E\b"


def _has_word(text: Column, kw: str) -> Column:
    """Whole-word, case-blind keyword test on the note text; the regex only runs where the plain substring occurs."""
    return F.expr(f"(instr(lower({TEXT_SQL}), {sql_literal(kw.lower())}) > 0 AND "
                  f"{TEXT_SQL} RLIKE {sql_literal(FLAGS + _keyword(kw))})")


def icd_suggestions(text: Column, codebook=ICD_CODEBOOK, k: int = 5) -> Column:
    """Array of (code, score) for kept codes, best first, ties in codebook order, at most ``k``."""
    def candidates(lowered):
        rows = []
        for order, (code, _desc, keywords, threshold) in enumerate(codebook):
            # the regex only runs where the plain substring occurs
            found = sum(F.when(F.contains(lowered, F.lit(kw.lower())) & text.rlike(FLAGS + _keyword(kw)), 1).otherwise(0)
                        for kw in keywords)
            rows.append(F.struct(found.alias("found"), F.lit(len(keywords)).alias("n"), F.lit(round(threshold * 100)).alias("percent"),
                                 F.lit(order).alias("ord"), F.lit(code).alias("code")))
        return F.array(*rows)

    # each keyword is looked up once, in a text lower-cased once
    counted = F.flatten(F.transform(F.array(F.lower(text)), candidates))
    # score >= threshold decided on integers: found * 100 >= threshold% * n
    kept = F.filter(counted, lambda c: (c["found"] > 0) & (c["found"] * 100 >= c["percent"] * c["n"]))
    ranked = F.array_sort(F.transform(kept, lambda c: F.struct(
        (-c["found"] / c["n"].cast("double")).alias("neg"), c["ord"], c["code"], (c["found"] / c["n"].cast("double")).alias("score"))))
    return F.slice(ranked, 1, k)


def suggest_icd(notes: DataFrame, codebook=ICD_CODEBOOK, k: int = 5) -> DataFrame:
    n = _notes(notes)
    s = n.select("note_id", icd_suggestions(_text(), codebook, k).alias("s"))
    return _once(s.select("note_id", F.transform("s", lambda x: x["code"]).alias("codes"),
                          F.transform("s", lambda x: x["score"]).alias("scores")))


# ---------------------------------------------------------------- sections

def section_map(text: Column, headings=SECTION_HEADINGS, limit: int = 500) -> Column:
    entries = []
    for name, alts, colon in headings:
        head = r"\b(?:" + "|".join(a.replace(" ", r"\s+") for a in alts) + r")\s*" + ("[:：]" if colon else "[:：]?")
        pat = "(?isU)" + head + r"\s*(.*?)(?=(?:\r\n|\r|\n)[a-z]|\z)"
        present = text.rlike("(?isU)" + head)
        content = F.regexp_extract(text, pat, 1)
        content = F.regexp_replace(content, r"^\s+|\s+$", "")
        content = F.substring(content, 1, limit)
        content = F.regexp_replace(F.regexp_replace(content, r"\r\n|\r|\n", " "), r"^\s+|\s+$", "")
        entries.append(F.struct(F.lit(name).alias("k"), content.alias("v"), present.alias("p")))
    kept = F.filter(F.array(*entries), lambda e: e["p"])
    return F.map_from_entries(F.transform(kept, lambda e: F.struct(e["k"], e["v"])))


def note_sections(notes: DataFrame, headings=SECTION_HEADINGS) -> DataFrame:
    """Up to twelve headed sections per note as a map; absent sections are missing."""
    n = _notes(notes)
    return _once(n.select("note_id", section_map(_text(), headings).alias("sections")))


# ---------------------------------------------------------------- summaries

def _sentences(notes: DataFrame, min_len: int) -> DataFrame:
    """(note_id, pos, sentence) for sentences split on .!? longer than ``min_len`` characters."""
    n = _notes(notes)
    parts = n.select("note_id", F.posexplode(F.split(_text(), r"[.!?]+")).alias("pos", "raw"))
    s = parts.select("note_id", "pos", F.regexp_replace("raw", r"^\s+|\s+$", "").alias("sentence"))
    return s.where(F.length("sentence") > min_len)


def _summarizer(n: int, stop: frozenset):
    """Vectorised per-note TF-IDF scorer (Arrow batches of notes in, summaries out)."""
    split_re = re.compile(r"[.!?]+")
    tok_re = re.compile(r"(?u)\b\w\w+\b")

    def one(text):
        if text is None:
            return None, 0
        sentences = [x.strip() for x in split_re.split(text) if len(x.strip()) > 15]
        if len(sentences) <= n:
            return text, len(sentences)
        docs = [[t for t in tok_re.findall(d.lower()) if t not in stop] for d in sentences + [text]]
        counts = {}
        for d in docs:
            for t in d:
                counts[t] = counts.get(t, 0) + 1
        vocab = sorted(counts)
        index = {t: i for i, t in enumerate(vocab)}
        tf = np.zeros((len(docs), len(vocab)))
        for r, d in enumerate(docs):
            for t in d:
                j = index.get(t)
                if j is not None:
                    tf[r, j] += 1
        df = (tf > 0).sum(axis=0)
        w = tf * (np.log((1 + len(docs)) / (1 + df)) + 1)
        norm = np.linalg.norm(w, axis=1, keepdims=True)
        w = np.divide(w, norm, out=np.zeros_like(w), where=norm > 0)
        scores = w[:-1] @ w[-1]
        top = sorted(np.argsort(-scores, kind="stable")[:n])
        return ". ".join(sentences[i] for i in top) + ".", len(sentences)

    @F.pandas_udf("struct<summary: string, n_sentences: int>")
    def score(texts: pd.Series) -> pd.DataFrame:
        out = [one(t) for t in texts]
        return pd.DataFrame({"summary": [o[0] for o in out], "n_sentences": [o[1] for o in out]})

    return score


def summarize(notes: DataFrame, n: int = 5) -> DataFrame:
    """Extractive summary: the ``n`` sentences most similar (TF-IDF cosine) to the whole note, in order.

    Sentences split on .!? and longer than 15 characters; TF-IDF is fitted per
    note on its sentences plus the whole text (smoothed idf, raw term counts,
    L2 norm, English stop words removed).
    A note is one row, so the scoring is a shuffle-free Arrow-batched pandas
    function over the notes' partitions. Notes with at most ``n`` sentences
    come back whole.
    """
    ship_package(notes.sparkSession)
    stop = frozenset(StopWordsRemover.loadDefaultStopWords("english"))
    scorer = _summarizer(n, stop)
    base = _notes(notes)
    s = base.select("note_id", scorer(F.col("clinical_text")).alias("r"))
    return _once(s.select("note_id", "r.summary", F.col("r.n_sentences").cast("int").alias("n_sentences")))


def note_digest(notes: DataFrame, findings=FINDING_CUES, risks=RISK_TERMS, summary_sentences: int = 4) -> DataFrame:
    """Per note: a 4-sentence summary, key findings by cue, weighted risk terms, word and section counts."""
    n = _notes(notes, "note_type")
    text = _text()
    sents = F.filter(F.transform(F.split(text, r"[.!?]+"), lambda s: F.regexp_replace(s, r"^\s+|\s+$", "")),
                     lambda s: F.length(s) > 20)
    cue_re = "(?iU)(?:" + "|".join(c.replace(" ", r"\s+") for c in findings) + ")"
    key = F.slice(F.filter(sents, lambda s: s.rlike(cue_re)), 1, 5)
    found = F.filter(F.array(*[F.struct(F.lit(-w).alias("neg"), F.lit(t).alias("risk"), F.lit(w).alias("severity_score"),
                                        _has_word(text, t).alias("hit")) for t, w in risks]),
                     lambda r: r["hit"])
    found = F.array_sort(found)
    words = F.size(F.filter(F.split(F.regexp_replace(text, r"^\s+|\s+$", ""), r"\s+"), lambda x: x != ""))
    d = n.select("note_id", "note_type", key.alias("key_findings"),
                 F.transform(found, lambda r: F.struct(r["risk"], r["severity_score"])).alias("risk_indicators"),
                 F.try_element_at(F.transform(found, lambda r: r["risk"]), F.lit(1)).alias("top_risk"),
                 F.size(found).alias("risk_count"), words.alias("word_count"),
                 F.size(F.map_keys(section_map(text))).alias("section_count"))
    s = summarize(notes, summary_sentences).select("note_id", F.col("summary").alias("extractive_summary"))
    return _once(d).join(s, "note_id", "left")


# ---------------------------------------------------------------- risk factors

def with_risk_factors(df: DataFrame, text: Column, rules=RISK_RULES, cues=NEGATION_CUES, lookback: int = 80,
                      name: str = "factors") -> DataFrame:
    """Add the note's present factors: array<struct<factor, weight, evidence, pack_years>>, in rule order.

    Cue spans and each rule's match spans are computed once in a first
    projection; the factor filters then only read those arrays.
    """
    factors = list(dict.fromkeys(r[0] for r in rules))
    pack = F.regexp_extract(text, r"(?i)(\d+)\s*pack[- ]year", 1)
    cols = [F.col(c) for c in df.columns]
    step1 = df.select(*cols, cue_spans(TEXT_SQL, cues).alias("_cues"), F.when(pack != "", pack.cast("int")).alias("_pack"),
                      *[spans(TEXT_SQL, r[1]).alias(f"_r{i}") for i, r in enumerate(rules)],
                      *[(text.rlike(FLAGS + r[3]) if r[3] else F.lit(False)).alias(f"_v{j}")
                        for j, r in enumerate(rules) if rules.index(r) == j])
    out = []
    for factor in factors:
        idx = [i for i, r in enumerate(rules) if r[0] == factor]
        weight = rules[idx[0]][2]
        hits = F.flatten(F.array(*[F.col(f"_r{i}") for i in idx]))
        surviving = F.filter(hits, lambda m: ~F.exists(F.col("_cues"),
                                                       lambda c: (c["s"] >= m["s"] - lookback) & (c["e"] <= m["s"])))
        present = (F.size(surviving) > 0) & ~F.col(f"_v{idx[0]}")
        smoking = factor.startswith("smoking")
        out.append(F.struct(F.lit(factor).alias("factor"), F.lit(float(weight)).alias("weight"),
                            F.lower(F.try_element_at(surviving, F.lit(1))["t"]).alias("evidence"),
                            (F.col("_pack") if smoking else F.lit(None).cast("int")).alias("pack_years"),
                            present.alias("present")))
    arr = F.transform(F.filter(F.array(*out), lambda x: x["present"]),
                      lambda x: F.struct(x["factor"], x["weight"], x["evidence"], x["pack_years"]))
    return step1.select(*cols, arr.alias(name))


def risk_factors(notes: DataFrame, rules=RISK_RULES) -> DataFrame:
    """One row per (note, present factor) with weight, evidence text and pack-years for smoking factors."""
    n = with_risk_factors(_notes(notes), _text(), rules)
    # inline_outer: a plain inline would let the optimizer infer a "has factors" filter and
    # push a copy of the whole matching pipeline below the de-duplication
    return _once(n.select("note_id", F.inline_outer("factors")).where(F.col("factor").isNotNull()), "note_id", "factor")


def composite_from(factors: Column, n_rules: int) -> list:
    """Score, category, top-5 drivers and count from a note's factor array (no shuffle)."""
    total = F.aggregate(factors, F.lit(0).cast("decimal(20,4)"),
                        lambda a, x: (a + x["weight"].cast("decimal(20,4)")).cast("decimal(20,4)"))
    raw = F.least(total * 200 / F.lit(n_rules), F.lit(100).cast("decimal(20,4)"))
    score = F.round(raw, 1).cast("double")
    cat = F.when(score >= 70, "Critical").when(score >= 45, "High").when(score >= 20, "Moderate").otherwise("Low")
    ordered = F.array_sort(F.transform(factors, lambda x: F.struct((-x["weight"]).alias("w"), x["factor"].alias("f"))))
    drivers = F.slice(F.transform(ordered, lambda x: x["f"]), 1, 5)
    return [score.alias("risk_score"), cat.alias("risk_category"), drivers.alias("drivers"),
            F.size(factors).cast("int").alias("n_factors")]


def composite_risk(notes: DataFrame, rules=RISK_RULES) -> DataFrame:
    """A 0-100 score from a note's factor weights, its category and top drivers; every note gets a row."""
    n_rules = len(dict.fromkeys(r[0] for r in rules))
    n = with_risk_factors(_notes(notes), _text(), rules, name="f")
    return _once(n.select("note_id", *composite_from(F.col("f"), n_rules)))


# ---------------------------------------------------------------- auto-coding

MODEL_VERSION = "keyword-v1"


def autocode_notes(notes: DataFrame, lexicon=ENTITY_LEXICON, codebook=ICD_CODEBOOK, rules=RISK_RULES,
                   min_chars: int = 50) -> DataFrame:
    """Per processed note: top 3 codes, first confidence, entity and risk counts, risk score and category."""
    n = _notes(notes, "patient_id").where(F.length(_text()) >= min_chars)
    text = _text()
    ents = entity_arrays(text, lexicon)
    n_rules = len(dict.fromkeys(r[0] for r in rules))
    s = with_risk_factors(n, text, rules, name="f").select(
        "note_id", "patient_id", "f", icd_suggestions(text, codebook, 3).alias("s"),
        sum(F.size(v) for v in ents.values()).alias("n_entities"))
    return _once(s.select("note_id", "patient_id", F.transform("s", lambda x: x["code"]).alias("top_codes"),
                          F.try_element_at("s", F.lit(1))["score"].alias("top_confidence"), F.col("n_entities").cast("int"),
                          F.size("f").cast("int").alias("n_risk_factors"), *composite_from(F.col("f"), n_rules)[:2]))


def autocode_summary(coded: DataFrame, top: int = 10) -> DataFrame:
    """Coverage (share of notes with a code), mean top confidence and the most frequent suggested codes."""
    head = coded.agg(F.count(F.lit(1)).alias("notes"), F.count_if(F.size("top_codes") > 0).alias("coded"),
                     F.avg("top_confidence").alias("mean_top_confidence"))
    head = head.select(F.lit("coverage").alias("kind"), F.lit(None).cast("string").alias("code"),
                       F.col("notes").cast("bigint").alias("count"),
                       F.try_divide(F.col("coded") * 100.0, F.col("notes")).alias("coverage_pct"), "mean_top_confidence")
    codes = (coded.select(F.explode("top_codes").alias("code")).groupBy("code").agg(F.count(F.lit(1)).alias("count"))
             .orderBy(F.col("count").desc(), "code").limit(top)
             .select(F.lit("top_code").alias("kind"), "code", "count", F.lit(None).cast("double").alias("coverage_pct"),
                     F.lit(None).cast("double").alias("mean_top_confidence")))
    return head.unionByName(codes)


def _norm_code(c):
    return F.regexp_replace(F.upper(F.trim(c)), r"\.", "")


def evaluate_coding(notes: DataFrame, diagnoses: DataFrame, codebook=ICD_CODEBOOK) -> DataFrame:
    """Suggested codes against the admission's recorded codes (dot, case and spaces ignored).

    One row per note with an admission that has codes, plus an 'ALL' row of means.
    """
    n = _notes(notes, "admission_id").where(F.col("admission_id").isNotNull())
    s = _once(n.select("note_id", "admission_id", F.transform(icd_suggestions(_text(), codebook, 5),
                                                               lambda x: x["code"]).alias("pred")))
    truth = (once(diagnoses, "diagnoses", "admission_id", "icd10_code").where(F.col("admission_id").isNotNull())
             .groupBy("admission_id").agg(F.array_distinct(F.collect_list(_norm_code("icd10_code"))).alias("truth")))
    j = s.join(truth, "admission_id")
    pred = F.transform("pred", lambda c: _norm_code(c))

    def hit(k):
        return F.size(F.array_intersect(F.slice(pred, 1, k), F.col("truth")))

    per = j.select("note_id",
                   F.when(F.size(pred) > 0, hit(1).cast("double")).otherwise(0.0).alias("precision_at_1"),
                   (hit(3) / F.lit(3.0)).alias("precision_at_3"),
                   (hit(5) / F.size("truth").cast("double")).alias("recall_at_5"),
                   F.when(F.array_sort(F.array_distinct(pred)) == F.array_sort(F.col("truth")), 1.0).otherwise(0.0)
                   .alias("exact_match"))
    mean = per.agg(*[F.avg(c).alias(c) for c in ["precision_at_1", "precision_at_3", "recall_at_5", "exact_match"]]).select(
        F.lit("ALL").alias("note_id"), "*")
    return per.unionByName(mean)


# Roll-up flags of a note, and the risk factors that set them.
RISK_FLAGS = {
    "smoking_current": ["smoking_current"], "smoking_former": ["smoking_former"], "alcohol_use": ["alcohol_use"],
    "drug_use": ["drug_use"], "family_hx": ["family_cancer", "family_heart_disease", "family_diabetes"],
    "noncompliant": ["noncompliant"], "fall_risk": ["fall_risk"],
    "sdoh_flag": ["homelessness", "food_insecurity", "transport_barrier"],
}


def note_risk_flags(notes: DataFrame, rules=RISK_RULES, flags=RISK_FLAGS) -> DataFrame:
    """Eight social and behavioural flags per note, true if the note has one of the flag's risk factors."""
    n = with_risk_factors(_notes(notes, "patient_id"), _text(), rules, name="f")
    names = F.transform("f", lambda x: x["factor"])
    return _once(n.select("note_id", "patient_id", *[F.arrays_overlap(names, F.array(*map(F.lit, factors))).alias(flag)
                                                     for flag, factors in flags.items()]))


# ---------------------------------------------------------------- jobs

def run_note_risk_flags(spark: SparkSession, root: str) -> DataFrame:
    return note_risk_flags(Tables(spark, root).clinical_notes)


def run_extract_entities(spark: SparkSession, root: str) -> DataFrame:
    return extract_entities(Tables(spark, root).clinical_notes)


def run_negated_findings(spark: SparkSession, root: str) -> DataFrame:
    return negated_findings(Tables(spark, root).clinical_notes)


def run_lifestyle_flags(spark: SparkSession, root: str) -> DataFrame:
    return lifestyle_flags(Tables(spark, root).clinical_notes)


def run_suggest_icd(spark: SparkSession, root: str) -> DataFrame:
    return suggest_icd(Tables(spark, root).clinical_notes)


def run_note_sections(spark: SparkSession, root: str) -> DataFrame:
    return note_sections(Tables(spark, root).clinical_notes)


def run_summarize_notes(spark: SparkSession, root: str) -> DataFrame:
    return summarize(Tables(spark, root).clinical_notes)


def run_note_digest(spark: SparkSession, root: str) -> DataFrame:
    return note_digest(Tables(spark, root).clinical_notes)


def run_risk_factors(spark: SparkSession, root: str) -> DataFrame:
    return risk_factors(Tables(spark, root).clinical_notes)


def run_composite_risk(spark: SparkSession, root: str) -> DataFrame:
    return composite_risk(Tables(spark, root).clinical_notes)


def run_note_autocoding(spark: SparkSession, root: str) -> DataFrame:
    """Code the notes, store per-note results (marked with the model version) and the coverage summary."""
    coded = autocode_notes(Tables(spark, root).clinical_notes)
    base = input_dir(spark, "note_autocoding", root)
    coded.withColumn("model_version", F.lit(MODEL_VERSION)).withColumn("processed_at", F.current_timestamp()) \
        .write.mode("overwrite").parquet(base + "/notes")
    stored = spark.read.parquet(base + "/notes")
    autocode_summary(stored).write.mode("overwrite").parquet(base + "/summary")
    return stored.drop("model_version", "processed_at")


def run_evaluate_coding(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return evaluate_coding(t.clinical_notes, t.diagnoses)
