import pytest

from carelake.operators import text
from carelake.operators.features import imaging_features

FLAGS = list(text.RISK_FLAGS)


@pytest.mark.parametrize(("note", "expected"), [
    ("Smokes 10 cigarettes per day, 20 pack-years.", {"smoking_current"}),
    ("FORMER SMOKER, quit 5 years ago.", {"smoking_former"}),
    ("Never smoker.", set()),
    ("Denies illicit drug use.", set()),
    ("Reports heavy alcohol use. Homeless since May.", {"alcohol_use", "sdoh_flag"}),
    ("Mother with type 2 diabetes.", {"family_hx"}),
    ("Poor adherence to medications. Fall at home.", {"noncompliant", "fall_risk"}),
    ("  \n ", set()), ("", set()), (None, set()),
])
def test_risk_flags(spark, note, expected):
    notes = spark.createDataFrame([("N1", "P1", note)] * 2, "note_id string, patient_id string, clinical_text string")
    rows = text.note_risk_flags(notes).collect()
    assert len(rows) == 1
    assert {f: rows[0][f] for f in FLAGS} == {f: f in expected for f in FLAGS}


def test_entities_take_the_longest_term(spark):
    notes = spark.createDataFrame([("N1", "Congestive  heart failure; insulin glargine. Type 2 Diabetes Mellitus")],
                                  "note_id string, clinical_text string")
    row = text.extract_entities(notes).first()
    assert row.conditions == ["congestive  heart failure", "type 2 diabetes mellitus"]
    assert row.medications == ["insulin glargine"]


def test_severity_of_findings(spark):
    found = {"Abnormal shadow": 1, "Normal heart size": 0, "No pneumothorax or effusion": 0, "Small effusion. No fracture": 2,
             "Metastatic disease": 4}
    notes = spark.createDataFrame([(t, "Radiology Report", t, True) for t in found],
                                  "note_id string, note_type string, clinical_text string, is_signed boolean")
    assert {r.note_id: r.finding_severity for r in imaging_features(notes).collect()} == found
