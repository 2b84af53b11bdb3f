"""Scope, search, published views and the list of failed checks, on whole tables and on small rows."""

import os
from collections import Counter

from carelake.operators import dashboard, quality
from carelake.plans import history
from carelake.sources.tables import Tables


def test_search_finds_any_column_and_merges_repeated_ids(spark):
    df = spark.createDataFrame(
        [("A1", "Sepsis ward", 12, None, ["sepsis"]), ("A1", None, 7, "post-SEPSIS", []), ("A2", "none", 712, None, ["sepsis"]),
         ("sepsis3", None, None, None, None)], "id string, place string, n int, note string, tags array<string>")
    found = {r.record_id: r.matched_columns for r in dashboard.search(df, "sepsis").collect()}
    assert found == {"A1": ["note", "place"], "sepsis3": ["id"]}
    assert {r.record_id for r in dashboard.search(df, "12").collect()} == {"A1", "A2"}


def test_scope_keeps_the_whole_last_day(spark):
    df = spark.sql("""select * from values (timestamp'2024-12-31 23:59:59', 'H1'), (timestamp'2025-01-01 00:00:00', 'H1'),
                      (timestamp'2024-05-01 00:00:00', 'H2'), (null, 'H1'), (timestamp'2024-05-01 00:00:00', null)
                      as t(at, hospital_id)""")
    count = lambda *limits: df.where(dashboard.in_scope("at", *limits)).count()
    assert count("2024-01-01", "2024-12-31", "H1") == 1
    assert count(None, None, "H1") == 3
    assert count(None, None, None) == 5


def test_scope_report_counts_the_rows_it_hands_on(spark, sf001):
    limits = ("2024-01-01", "2024-12-31", "H007")
    report = {r.table_name: r for r in dashboard.run_dashboard_scope(spark, sf001, *limits).collect()}
    for name, rows in dashboard.scoped(Tables(spark, sf001), *limits).items():
        assert report[name].rows_in_scope == rows.count() <= report[name].rows_total


def test_failed_checks_agree_with_the_summary(spark, sf001, tmp_path):
    for name in ("admissions", "diagnoses"):
        os.symlink(f"{sf001}/{name}.parquet", tmp_path / f"{name}.parquet")
    failed = quality.run_failed_quality_checks(spark, str(tmp_path)).collect()
    summary = quality.run_quality_summary(spark, str(tmp_path)).where("table_name <> 'ALL' and failed > 0")
    assert Counter(r.table_name for r in failed) == {r.table_name: r.failed for r in summary.collect()}
    assert all(r.details for r in failed)


def test_history_is_found_again_and_a_repeated_load_changes_nothing(spark, sf001):
    first = history.run_patient_history_scd2(spark, sf001)
    again = history.run_patient_history_scd2(spark, sf001)
    assert first.inputFiles() != again.inputFiles()
    assert first.exceptAll(again).count() == again.exceptAll(first).count() == 0


def test_views_can_be_published_again_and_read_by_name(spark, sf001):
    dashboard.publish_views(spark, sf001)
    counts = {r.view_name: r.row_count for r in dashboard.publish_views(spark, sf001).collect()}
    assert set(counts) == set(dashboard.REPORTING_VIEWS)
    for name, n in counts.items():
        assert spark.sql(f"select count(*) from {name}").first()[0] == n
