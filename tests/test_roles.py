import pytest

from carelake.operators import privacy

TABLES = """patients diagnoses lab_results admissions clinical_notes imaging_records bed_utilization vitals_feed billing insurance_claims
appointments emergency_visits patient_feedback staff_schedule doctors hospitals""".split()
MAY_READ = {
    "physician": "patients diagnoses lab_results admissions clinical_notes imaging_records",
    "nurse": "patients admissions lab_results bed_utilization vitals_feed",
    "analyst": "patients admissions diagnoses lab_results billing insurance_claims appointments emergency_visits",
    "data_engineer": " ".join(TABLES),
    "executive": "billing insurance_claims bed_utilization patient_feedback staff_schedule",
    "researcher": "patients diagnoses lab_results admissions",
    "billing_staff": "billing insurance_claims patients",
    "visitor": "",
}


@pytest.mark.parametrize("role", MAY_READ)
def test_each_role_reads_its_tables_only(role):
    assert [t for t in TABLES if privacy.allowed(role, t)] == [t for t in TABLES if t in MAY_READ[role].split()]
