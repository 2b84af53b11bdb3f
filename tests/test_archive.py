from carelake.plans import archive
from carelake.sources.tables import Tables


def test_every_large_table_is_archived(spark, sf001, tmp_path):
    spark.conf.set("spark.carelake.output.dir", str(tmp_path))
    try:
        got = archive.run_archive_partitioned(spark, sf001)
        rows = {t: Tables(spark, sf001).get(t).count() for t in archive.ARCHIVE_DEFAULTS}
        assert got.columns == ["period", "rows_written"]
        periods = got.collect()
        assert len({r.period for r in periods}) == len(periods)
        assert sum(r.rows_written for r in periods) == sum(rows.values())
        kept = {p.name: spark.read.parquet(str(p)).count() for p in (tmp_path / "archive").glob("*/*")}
        assert kept == rows
    finally:
        spark.conf.unset("spark.carelake.output.dir")
