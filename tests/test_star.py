import pytest

from carelake.plans import star
from tests import oracle


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_and_keys(spark, folder, request, monkeypatch, tmp_path):
    monkeypatch.setattr(oracle, "TABLES", [*oracle.TABLES, "doctors"])
    root = request.getfixturevalue(folder)
    oracle.assert_same(star.load_star(spark, root, f"{tmp_path}/first"), root, star.STAR_SCHEMA_LOAD_SQL)
    for fact, (_, _, links) in star.FACTS.items():
        rows = spark.read.parquet(f"{tmp_path}/first/{fact}")
        for dimension in links:
            members = spark.read.parquet(f"{tmp_path}/first/dim_{dimension}").select(f"{dimension}_key")
            assert members.count() == members.distinct().count()
            assert rows.join(members, f"{dimension}_key", "left_anti").isEmpty(), (fact, dimension)


def test_a_rerun_gives_the_same_rows(spark, odd, tmp_path):
    for run in ("first", "second"):
        star.load_star(spark, odd, f"{tmp_path}/{run}")
    for table in ("dim_patients", "dim_insurance", "fact_claims"):
        first, second = (spark.read.parquet(f"{tmp_path}/{run}/{table}") for run in ("first", "second"))
        assert first.exceptAll(second).isEmpty() and second.exceptAll(first).isEmpty()
