from pyspark.sql import functions as F

from carelake.operators import quality
from carelake.plans.nightly import nightly_load
from carelake.sources.tables import Tables


def test_a_clean_load_replaces_the_tables_and_a_faulty_one_leaves_them(spark, sf001, tmp_path):
    """The tables with the faults that the checks find taken out, as a source system would mend them."""
    t = Tables(spark, sf001)
    known = {(table, c): list(values) for table, c, values in quality.VALUE_SET_CHECKS}
    (_, code, _, pattern, _), = quality.PATTERN_CHECKS
    frames = {
        "patients": t.patients.where(F.col("gender").isin(known["patients", "gender"]) &
                                     F.col("blood_group").isin(known["patients", "blood_group"])).dropDuplicates(["patient_id"]),
        "admissions": t.admissions.withColumn("admission_type", F.initcap("admission_type")).dropDuplicates(["admission_id"]),
        "lab_results": t.lab_results.dropDuplicates(["result_id"]),
        "diagnoses": t.diagnoses.where(F.col(code).rlike(pattern)).dropDuplicates(["diagnosis_id"]),
    }
    frames = {name: df.persist() for name, df in frames.items()}
    out = str(tmp_path)
    loaded = {r.table_name: r for r in nightly_load(frames, out).collect()}
    assert set(loaded) == set(frames) and {r.status for r in loaded.values()} == {"LOADED"}
    for name, r in loaded.items():
        assert r.rows_read == frames[name].count() and r.rows_written == spark.read.parquet(f"{out}/{name}").count() > 0
    before = spark.read.parquet(f"{out}/patients").count()
    blocked = nightly_load({**frames, "patients": frames["patients"].union(frames["patients"])}, out).collect()
    assert {(r.status, r.rows_written) for r in blocked} == {("BLOCKED", 0)}
    assert spark.read.parquet(f"{out}/patients").count() == before
