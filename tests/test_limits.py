"""Jobs that have to go on past what small tables need: long clusters, many categories, absent tables."""

import os
from carelake.operators import quality, text


def test_gate_fails_when_a_table_is_absent(spark, sf001, tmp_path):
    for name in ("admissions", "lab_results", "diagnoses", "vitals_feed"):
        os.symlink(f"{sf001}/{name}.parquet", tmp_path / f"{name}.parquet")
    rows = {r.table_name: r for r in quality.run_quality_gate(spark, str(tmp_path)).collect()}
    assert not rows["patients"].present and rows["admissions"].present
    assert not any(r.gate_passed for r in rows.values())
    summary = {r.table_name: r for r in quality.run_quality_summary(spark, str(tmp_path)).collect()}
    assert summary["patients"].failed == summary["patients"].total_checks == 1


def test_summary_uses_all_terms(spark):
    filler = ". ".join(" ".join(f"term{i}x{j}" for j in range(12)) for i in range(120))
    note = spark.createDataFrame([("N1", filler + ". zebra zebra zebra stripes here. zebra stripes seen again")],
                                 "note_id string, clinical_text string")
    row = text.summarize(note, 2).first()
    assert row.summary.count("zebra") == 4
