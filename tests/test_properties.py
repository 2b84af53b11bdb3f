"""Property and boundary tests on small rows built here (all names, notes and keys are made up for the tests)."""

import hashlib
import hmac
import re
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carelake.functions.common import rdiv
from carelake.operators import features, privacy, quality, text
from carelake.plans.history import scd2
from carelake.streaming import vitals


def _half_away(fr: Fraction, places: int) -> float:
    q = abs(fr) * 10 ** places
    n = int(q + Fraction(1, 2))
    return (n if fr >= 0 else -n) / 10 ** places


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(1, 10**6)), min_size=1, max_size=20))
def test_rdiv_is_exact_half_away_rounding(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(rdiv("n", "d", 2, 100)).collect()]
    assert got == [_half_away(Fraction(n * 100, d), 2) for n, d in pairs]


def test_pseudonym_matches_hmac_sha256(spark):
    key = "made-up-test-key"
    values = ["Ana", "Zoë  ", "O'NEIL", "", None]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v string").select(privacy.pseudonym("v", key)).collect()]
    want = [hmac.new(key.encode(), v.encode(), hashlib.sha256).hexdigest()[:16] if v else v for v in values]
    assert got == want


def test_encryption_round_trip_and_roles(spark):
    key = "made-up-test-key"
    df = spark.createDataFrame([("P1", "Ana", None), ("P2", "Bo", "1980-01-02")], "patient_id string, first_name string, dob string")
    enc = privacy.encrypt_columns(df, ["first_name", "dob"], key)
    assert enc.where(F.col("first_name") == "Ana").count() == 0
    back = privacy.decrypt_columns(enc, ["first_name", "dob"], key, "nurse")
    assert sorted(back.collect()) == sorted(df.collect())
    hidden = privacy.decrypt_columns(enc, ["first_name", "dob"], key, "analyst")
    assert hidden.where(F.col("first_name").isNotNull()).count() == 0
    with pytest.raises(Exception):
        privacy.decrypt_columns(enc, ["first_name"], "other-key", "nurse").collect()


def test_k_anonymity_counts_null_groups(spark):
    rows = [("10-19", "F", None)] * 3 + [("10-19", "F", "123")] * 5
    df = spark.createDataFrame(rows, "age_group string, gender string, zip_3 string")
    r = privacy.k_anonymity(df, k=5).first()
    assert (r.min_group_size, r.violated_groups, r.total_groups, r.satisfied) == (3, 1, 2, False)


NOTE = ("HISTORY OF PRESENT ILLNESS:\nPatient denies chest pain. No evidence of pneumonia.\n"
        "PAST MEDICAL HISTORY:\nType 2 diabetes, hypertension, CHF.\nSOCIAL HISTORY:\nNever smoker. Lives alone.\n"
        "ASSESSMENT:\nStable diabetes.")  # made-up note


def _notes(spark, texts):
    return spark.createDataFrame([(f"N{i}", t) for i, t in enumerate(texts)], "note_id string, clinical_text string")


def test_spans_match_python_offsets(spark):
    pattern = r"\b(diabetes|hypertension|CHF)\b"
    df = _notes(spark, [NOTE, "", None, "ÄÖ diabetes; CHF\r\nchf"])
    got = df.select("note_id", text.spans(text.TEXT_SQL, pattern).alias("s")).orderBy("note_id").collect()
    for r, t in zip(got, [NOTE, "", None, "ÄÖ diabetes; CHF\r\nchf"]):
        want = [(m.start(), m.end(), m.group(0)) for m in re.finditer(pattern, t or "", re.I)]
        assert [(x.s, x.e, x.t) for x in r.s] == want


def test_negation_window_boundary(spark):
    base = "no" + " " * 60 + "asthma"            # starts 60 characters after the cue ends: negated
    past = "no" + " " * 61 + "asthma"            # 61: affirmed
    r = {x.note_id: x for x in text.negated_findings(_notes(spark, [base, past])).collect()}
    assert r["N0"].negated == ["asthma"] and r["N0"].affirmed == []
    assert r["N1"].negated == [] and r["N1"].affirmed == ["asthma"]


def test_lifestyle_flags_ignore_negation(spark):
    r = text.lifestyle_flags(_notes(spark, [NOTE, None])).orderBy("note_id").collect()
    assert r[0].smoking is True and r[1].smoking is False and r[1].alcohol is False


def test_composite_risk_example(spark):
    rules = [("a", r"\bfoo\b", 0.9, None), ("b", r"\bbar\b", 0.7, None)] + [(f"z{i}", r"\bqqqq\b", 0.5, None)
                                                                         for i in range(14)]
    r = text.composite_risk(_notes(spark, ["foo and bar"]), rules).first()
    assert (r.risk_score, r.risk_category, r.drivers, r.n_factors) == (20.0, "Moderate", ["a", "b"], 2)


def test_risk_factor_negation_and_veto(spark):
    rules = [("smoking_current", r"\bsmokes\b", 0.9, r"\bquit\b"), ("alcohol_use", r"\balcohol\b", 0.7, None)]
    notes = _notes(spark, ["He smokes. Denies alcohol.", "He smokes but quit last year.", "smokes 20 pack-year"])
    got = {(r.note_id, r.factor): r for r in text.risk_factors(notes, rules).collect()}
    assert ("N0", "smoking_current") in got and ("N0", "alcohol_use") not in got
    assert ("N1", "smoking_current") not in got
    assert got[("N2", "smoking_current")].pack_years == 20


def test_suggest_icd_orders_by_score_then_codebook(spark):
    book = [("A", "a", ["alpha", "beta"], 0.5), ("B", "b", ["alpha"], 0.5), ("C", "c", ["gamma", "x", "y", "z"], 0.25)]
    r = text.suggest_icd(_notes(spark, ["alpha gamma"]), book).first()
    assert r.codes == ["B", "A", "C"] and r.scores == [1.0, 0.5, 0.25]


def test_note_sections_map(spark):
    r = text.note_sections(_notes(spark, [NOTE])).first().sections
    assert r["hpi"] == "Patient denies chest pain. No evidence of pneumonia."
    assert r["assessment"] == "Stable diabetes."
    assert "labs" not in r


def _feed(spark, bodies):
    rows = [(0, i, None, "k", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "msg_partition int, msg_offset long, msg_timestamp timestamp, msg_key string, msg_value string")


def test_alert_thresholds(spark):
    bodies = ['{"spo2": 87}', '{"spo2": 88}', '{"spo2": 92}', 'PING', '{"spo2": "87"}']
    a = vitals.vital_alerts(vitals.readings(_feed(spark, bodies)))
    counts = {r.msg_offset: r["count"] for r in a.groupBy("msg_offset").count().collect()}
    assert counts == {0: 2, 1: 1}


def test_parse_vitals_partial_and_timestamps(spark):
    bodies = ['{"heart_rate": "85", "spo2": 97, "timestamp": "2024-12-01 10:00:00"}',
              '{"heart_rate": 90, "timestamp": "2024-12-01T10:00:00+02:00"}', '[1,2]', '{"timestamp": "not-a-time"}']
    r = vitals.parse_vitals(_feed(spark, bodies)).orderBy("msg_offset").collect()
    assert r[0].heart_rate is None and r[0].spo2 == 97.0 and str(r[0].event_timestamp) == "2024-12-01 10:00:00"
    assert str(r[1].event_timestamp) == "2024-12-01 08:00:00"
    assert r[2].heart_rate is None and r[2].timestamp is None and r[3].event_timestamp is None


def test_not_null_status_bands(spark):
    frames = {"patients": spark.createDataFrame([(None,)] * 1 + [("x",)] * 199, "first_name string")}
    r = quality.not_null_checks(frames, [("patients", "first_name", 0.5), ("patients", "missing_col", 0.0)]).collect()
    got = {x.column_name: (x.status, x.value) for x in r}
    assert got["first_name"] == ("PASS", 0.5) and got["missing_col"] == ("FAIL", None)


def test_quality_gate_fails_missing_table(spark):
    summary = spark.createDataFrame([("patients", 0), ("admissions", 0)], "table_name string, failed long")
    r = {x.table_name: x for x in quality.quality_gate(summary, ["patients", "admissions", "lab_results"]).collect()}
    assert r["lab_results"].present is False and not r["patients"].gate_passed


def test_stratified_split_shares_and_stability(spark):
    rows = [(f"A{i}", 1 if i % 7 == 0 else 0) for i in range(6000)]
    df = spark.createDataFrame(rows, "admission_id string, label int")
    s = features.stratified_split(df).cache()
    for r in s.groupBy("label").agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("is_test").cast("int")).alias("t")).collect():
        if r.n >= 1000:
            assert 0.19 <= r.t <= 0.21
    again = features.stratified_split(df.repartition(7))
    assert s.exceptAll(again).count() == 0


def test_fraud_amount_patterns(spark):
    rows = [(f"C{i}", "I", "P", "PPO", "Approved", a, a, a, None, None, False)
            for i, a in enumerate(["1000.00", "999.00", "999.50", "4950.00"])]
    schema = ("claim_id string, insurance_provider string, patient_id string, insurance_plan_type string, claim_status string, "
              "claim_amount string, approved_amount string, patient_responsibility string, submission_date date, "
              "service_date_from date, fraud_flag boolean")
    df = spark.createDataFrame(rows, schema)
    df = df.select(*[F.col(c).cast("decimal(12,2)").alias(c) if "amount" in c or "responsibility" in c else F.col(c)
                     for c in df.columns])
    r = {x.claim_id: x for x in features.fraud_features(df).collect()}
    assert r["C0"].round_amount and not r["C0"].just_under_threshold
    assert r["C1"].just_under_threshold and not r["C2"].just_under_threshold and r["C3"].just_under_threshold


def test_scd2_versions_and_idempotence(spark):
    import datetime as dt

    t = [dt.datetime(2024, 1, d) for d in (1, 2, 3, 4)]
    rows = [("P1", t[0], "CA", None), ("P1", t[1], "CA", None), ("P1", t[2], "CA", ""), ("P1", t[3], "NY", ""),
            ("P1", t[3], "NY", "")]
    feed = spark.createDataFrame(rows, "patient_id string, updated_at timestamp, address_state string, last_name string")
    hist = scd2(feed, ["address_state", "last_name"])
    r = hist.orderBy("scd_version").collect()
    assert [x.scd_version for x in r] == [1, 2, 3] and [x.scd_is_current for x in r] == [False, False, True]
    again = scd2(feed, ["address_state", "last_name"], history=hist)
    assert again.exceptAll(hist).count() == 0 and hist.exceptAll(again).count() == 0
