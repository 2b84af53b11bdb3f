import duckdb
import numpy as np
import pytest

from carelake.operators import operations, views
from carelake.sources.tables import Tables


def ask(sql, root):
    return duckdb.sql(sql.replace("@", root)).fetchall()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_utilization_counts_the_roster(spark, folder, request):
    root = request.getfixturevalue(folder)
    rows = operations.run_staff_utilization(spark, root).collect()
    for grouping, keys in (("department_shift", ("department_id", "shift_type")), ("employee_type", ("employee_type",))):
        want = ask(f"""SELECT {', '.join(keys)}, COUNT(*), COUNT(*) FILTER (lower(status) = 'completed'), COUNT(*) FILTER (lower(status) = 'called off'),
            SUM(overtime_hours)::DOUBLE, AVG(patients_assigned) FROM (SELECT DISTINCT * FROM '@/staff_schedule.parquet') GROUP BY ALL""", root)
        got = {tuple(r[k] for k in keys): r for r in rows if r.grouping == grouping}
        assert len(got) == len(want)
        for *key, n, done, off, overtime, patients in want:
            r = got[tuple(key)]
            assert (r.scheduled_shifts, r.completed, r.called_off) == (n, done, off)
            assert r.overtime_hours == pytest.approx(overtime or 0) and r.avg_patients_per_shift == pytest.approx(patients)
            assert r.completion_pct == pytest.approx(100 * done / n, abs=0.0051)


def test_demand_meets_scheduled_shifts(spark, sf001):
    got = {r.weekday: (r.admissions, r.shifts) for r in operations.run_staffing_vs_demand(spark, sf001).collect()}
    count = lambda table, key, day: dict(ask(f"SELECT isodow({day}) - 1, COUNT(DISTINCT {key}) FROM '@/{table}.parquet' GROUP BY 1", sf001))
    admissions, shifts = count("admissions", "admission_id", "admit_date"), count("staff_schedule", "schedule_id", "shift_date")
    assert got == {d: (admissions[d], shifts[d]) for d in range(7)}


def test_every_kpi_has_a_value(spark, sf001):
    kpis = {r.kpi: r.value for r in operations.run_service_level_kpis(spark, sf001).collect()}
    assert len(kpis) == 15 and None not in kpis.values()
    worked, overtime = ask("""SELECT 100 * SUM(actual_hours) / SUM(scheduled_hours), 100 * SUM(overtime_hours) / SUM(actual_hours)
        FROM (SELECT DISTINCT * FROM '@/staff_schedule.parquet') WHERE lower(status) = 'completed'""", sf001)[0]
    assert kpis["worked_vs_scheduled_hours_pct"] == pytest.approx(worked) and kpis["overtime_share_pct"] == pytest.approx(overtime)
    median = ask("""SELECT quantile_cont((epoch_us(resulted_datetime) - epoch_us(collection_datetime)) / 3600000000, 0.5)
        FROM '@/lab_results.parquet'""", sf001)[0][0]
    assert kpis["lab_turnaround_median_hours"] == pytest.approx(median)
    assert {r.kpi: r.value for r in views.run_executive_kpis(spark, sf001).collect()}["patient_rating"] > 0
