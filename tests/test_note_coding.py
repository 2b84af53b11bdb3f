"""Keyword and phrase matching in clinical notes: nothing is searched more often than needed, and nothing is missed."""

from pyspark.sql import functions as F

from carelake.operators import text


def test_each_keyword_is_looked_up_once(spark, capsys):
    """Made-up notes and codes."""
    book = [("J45", "Asthma", ["asthma", "wheeze"], 0.5), ("I10", "Hypertension", ["hypertension"], 1.0)]
    notes = spark.createDataFrame([("1", "Known ASTHMA."), ("2", "Hypertension, wheeze and asthma"), ("3", "asthmatic")],
                                  "note_id string, clinical_text string")
    got = notes.select("note_id", text.icd_suggestions(F.col("clinical_text"), book).alias("s"))
    assert {r.note_id: [(x.code, x.score) for x in r.s] for r in got.collect()} == {
        "1": [("J45", 0.5)], "2": [("J45", 1.0), ("I10", 1.0)], "3": []}
    capsys.readouterr()
    got.explain("extended")
    analyzed = capsys.readouterr().out.split("== Analyzed Logical Plan ==")[1].split("== Optimized")[0]
    assert analyzed.count("RLIKE") == 3


def test_first_letters_change_no_match(spark):
    pattern = r"\b(?:sepsis|no\s+fever|kidney)\b"
    assert text.letter_first(pattern) == "(?=[kns])" + pattern and text.letter_first(r"\b(?:a?b|c)\b") == r"\b(?:a?b|c)\b"
    notes = spark.createDataFrame([("Sepsis, NO  fever; asepsis",), ("ſepsis Kidney kidneys",), ("",)], "t string")
    plain = F.regexp_extract_all("t", F.lit(text.FLAGS + pattern), F.lit(0))
    rows = notes.select(text.matches(F.col("t"), pattern).alias("a"), plain.alias("b")).collect()
    assert [len(r.a) for r in rows] == [2, 2, 0] and all(r.a == r.b for r in rows)
