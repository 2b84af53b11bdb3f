import duckdb
import pytest

from carelake.operators import appointments, experience
from carelake.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_surveys_and_studies(spark, request, folder):
    root = request.getfixturevalue(folder)
    overall = experience.run_patient_experience(spark, root).filter("dimension = 'overall'").first()
    surveys, score = duckdb.sql(f"""
        SELECT count(*), round(100.0 * (count(*) FILTER (likelihood_recommend >= 9)
               - count(*) FILTER (likelihood_recommend <= 6)) / count(likelihood_recommend), 2)
        FROM (SELECT DISTINCT ON (feedback_id) * FROM '{root}/patient_feedback.parquet')""").fetchall()[0]
    assert (overall.surveys, overall.net_promoter_score) == (surveys, score)
    queue = experience.run_radiology_triage(spark, root).collect()
    want = duckdb.sql(f"""
        SELECT DISTINCT image_id FROM '{root}/imaging_records.parquet'
        WHERE critical_finding AND coalesce(lower(trim(report_status)) IN ('draft', 'preliminary'), true)""").fetchall()
    assert sorted(r.image_id for r in queue) == sorted(r[0] for r in want)


def test_specialties_come_from_the_directory(spark, odd):
    t = Tables(spark, odd)
    names = {r.specialization for r in appointments.noshow_by_specialty(t.appointments, t.doctors, min_n=1).collect()}
    assert names - {"Unknown"} and all(n == n.strip() and n[0].isupper() for n in names)
