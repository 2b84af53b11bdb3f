"""Secrets in texts: candidates by their form, and a random forest that removes false findings."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.shared import documents, stored

SHORTEST = 16
FORM = f"[A-Za-z0-9+/_=-]{{{SHORTEST},}}"
WORDING = "(?i)(key|token|secret|passw|pwd|auth|credential)"  # words that name a secret
LEAST = 4  # characters of a value that such a word assigns
NAMES = r"(?i:key|token|secret|passwd|password|passphrase|pwd|auth|credentials?)"
QUOTED = rf"(?<=[\"'`])[^\s\"'`\\]{{{LEAST},}}(?=[\"'`\\])"
BARE = rf"(?![=:>]|[a-z]+://)[^\s\"'`\\,;&<>(){{}}\[\]]{{{LEAST - 1},}}[^\s\"'`\\,;&<>(){{}}\[\].:]"
ASSIGNING = rf"{NAMES}[\"'`\\]{{0,3}}\s{{0,2}}[=:]{{1,3}}>?\s{{0,2}}[\"'`\\]{{0,4}}"
HERE = rf"[A-Za-z0-9+/_-]*{NAMES}=(?:{BARE})|{FORM}|(?<={ASSIGNING})(?:{QUOTED}|{BARE})"
OPENING = "[=:>\"'`\\\\]"  # what may stand between a name and its value
FORMATS = "^(A[KS]IA[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abp]-[A-Za-z0-9-]+|[rs]k_live_[A-Za-z0-9]+)$"
SAMPLE = 20_000  # labelled findings that the forest is trained on, about, half of each label
DICTIONARY = 300  # frequent words that the coverage is measured with
FEATURES = ["length", "digits", "capitals", "transitions", "coverage", "path", "named", "assigned", "near"]


def dictionary(docs: DataFrame, size: int = DICTIONARY) -> list[str]:
    """The most frequent words of three to eight letters in all documents; ties go to the first by alphabet."""
    words = docs.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\b[a-z]{3,8}\b"), F.lit(0))).alias("w"))
    return [r.w for r in words.groupBy("w").count().orderBy(F.desc("count"), "w").limit(size).collect()]


def candidates(docs: DataFrame) -> DataFrame:
    """``doc_id, at, before, word, after, candidate`` for every long run of key characters, and for every shorter value
    that a credential word assigns.

    ``at`` counts words from 0. ``word`` is the part of the word from the end of the candidate before it; the first
    candidate of a word has up to two words in ``before``, and each has one in ``after``.
    """
    def parts(group: int) -> Column:
        first = rf"(?<=^{OPENING}{{0,6}})(?:{QUOTED}|{BARE})"
        whole = lambda found: F.lit(rf"(?s)\G.*?({found})[\"'`)\]}}]*")
        return F.when(F.col("assigns"), F.regexp_extract_all("word", whole(f"{first}|{HERE}"), F.lit(group))).otherwise(
            F.regexp_extract_all("word", whole(HERE), F.lit(group)))

    names = docs.select("doc_id", "text", F.col("text").rlike(ASSIGNING).alias("names"))
    chosen = f"""
        transform(array(split(text, '[\\\\x20\\\\x09-\\\\x0D]+')), words ->
            transform(filter(sequence(0, size(words) - 1), i -> length(words[i]) >= {SHORTEST} or names
                    and length(words[i]) >= {LEAST} and (contains(words[i], '=') or contains(words[i], ':')
                        or get(words, i - 1) rlike '[=:]>?[^A-Za-z0-9]*$')), i -> struct(
                i as at, concat_ws(' ', get(words, i - 2), get(words, i - 1)) as before, words[i] as word,
                coalesce(get(words, i + 1), '') as after)))[0]"""
    found = names.select("doc_id", F.explode(F.expr(chosen)).alias("w")).select("doc_id", "w.*")
    lead = F.concat_ws(" ", "before", F.regexp_extract("word", f"^{OPENING}*", 0))
    each = found.withColumn("assigns", lead.rlike(f"{ASSIGNING}$")).select(
        "*", F.posexplode(F.arrays_zip(parts(0).alias("part"), parts(1).alias("candidate"))).alias("nth", "p"))
    return each.select("doc_id", "at", F.when(F.col("nth") == 0, F.col("before")).otherwise("").alias("before"),
                       F.col("p.part").alias("word"), "after", F.col("p.candidate").alias("candidate"))


def with_features(found: DataFrame, words: list[str]) -> DataFrame:
    """The findings with what the forest judges: their length and characters, how far common words cover them, whether
    they lie in a path, and the words around them."""
    def share(pattern: str) -> Column:
        return F.regexp_count("candidate", F.lit(pattern)) / F.length("candidate")

    lead = F.expr("right(left(word, instr(word, candidate) - 1), 60)")
    name = F.concat(F.regexp_extract(lead, "[^,;&?{]*$", 0), F.regexp_extract("candidate", "^[^=:]*[=:]", 0))
    common = "|".join(sorted(words, key=lambda w: (-len(w), w))) or "$^"
    uncovered = F.length(F.regexp_replace(F.lower("candidate"), common, ""))
    return found.withColumns({
        "length": F.length("candidate").cast("double"),
        "digits": share("[0-9]"), "capitals": share("[A-Z]"),
        "transitions": share("[A-Za-z][0-9]") + share("[0-9][A-Za-z]") + share("[a-z][A-Z]"),
        "coverage": 1 - uncovered / F.length("candidate"),
        "path": F.regexp_count("word", F.lit("[/.]")).cast("double"),
        "named": F.concat_ws(" ", "before", name).rlike(WORDING).cast("double"),
        "assigned": F.concat_ws(" ", "before", lead, "candidate").rlike("[=:]").cast("double"),
        "near": F.concat_ws(" ", "before", "after").rlike(rf"(?i)\b({common})\b").cast("double"),
    })


def format_labels(found: DataFrame) -> DataFrame:
    """``label`` 1 for findings in a provider's key format, or named as a secret, assigned and not a plain word."""
    named = (F.col("named") == 1) & (F.col("assigned") == 1) & (F.col("digits") > 0)
    return found.withColumn("label", (F.col("candidate").rlike(FORMATS) | named).cast("double"))


def judged(found: DataFrame, labelled: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``found`` with ``score``, the forest's probability that a finding is a secret.

    The forest learns from the findings in ``labelled``, of which it takes about ``sample``, half of each label, by a
    hash of the finding. With a single label to learn from, every finding gets that label as its score.
    """
    sizes = {r.label: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return found.withColumn("score", F.lit(float(next(iter(sizes), 0.0))))
    draw = F.pmod(F.xxhash64("doc_id", "at", "candidate"), F.lit(1_000_000)) / 1_000_000.0
    part = F.when(F.col("label") == 1, sample / 2 / sizes[1.0]).otherwise(sample / 2 / sizes[0.0])
    weight = F.when(F.col("label") == 1, 1.0 / min(sizes[1.0], sample / 2)).otherwise(1.0 / min(sizes[0.0], sample / 2))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(numTrees=20, maxDepth=6, seed=7, weightCol="weight", minWeightFractionPerNode=0.001)
    model = forest.fit(vectors.transform(labelled.filter(draw < part).withColumn("weight", weight * 1000)).select(
        "features", "label", "weight"))
    return model.transform(vectors.transform(found)).withColumn("score", vector_to_array("probability")[1])


def find(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """``doc_id, at, secret, score`` for each finding that the forest holds to be a secret.

    ``labelled`` has findings with their features and ``label``; without it, findings in well-known key formats serve
    as examples. Null and empty texts have no findings, and repeated rows each have their own.
    """
    docs = docs.select("doc_id", "text")
    found = stored(with_features(candidates(docs), dictionary(docs)), "findings")
    scored = judged(found, format_labels(found) if labelled is None else labelled)
    return scored.filter("score >= 0.5").select("doc_id", "at", F.col("candidate").alias("secret"), "score")


def run_find(spark: SparkSession, root: str) -> DataFrame:
    return find(documents(spark, root))
