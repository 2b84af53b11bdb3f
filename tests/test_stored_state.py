import json

import pytest

from carelake.ml.sitewise import grouped_auc
from carelake.operators import privacy
from carelake.streaming.vitals import parse_vitals


def test_text_fields_of_another_json_type_are_null(spark):
    bodies = [{"patient_id": "P1", "bed_id": 7, "device_id": {"a": 1}, "heart_rate": 80, "alarm_type": None},
              {"patient_id": 123, "bed_id": "B", "timestamp": "2024-01-02T03:04:05Z", "heart_rate": "80"}]
    rows = [(0, i, None, None, json.dumps(b)) for i, b in enumerate(bodies)] + [(0, 2, None, None, "no json")]
    feed = spark.createDataFrame(rows, "msg_partition int, msg_offset long, msg_timestamp timestamp, msg_key string, "
                                       "msg_value string")
    first, second, broken = parse_vitals(feed).orderBy("msg_offset").collect()
    assert (first.patient_id, first.bed_id, first.device_id, first.heart_rate, first.alarm_type) == ("P1", None, None, 80, None)
    assert (second.patient_id, second.bed_id, second.heart_rate) == (None, "B", None)
    assert second.event_timestamp is not None
    assert broken.patient_id is None and broken.heart_rate is None


def test_a_repeated_erasure_is_logged_once(spark, tmp_path):
    patients = spark.createDataFrame([("P1",), ("P1",), ("P2",), ("P3",)], "patient_id string")
    for wanted in (["P1"], ["P1"], ["P1", "P2"]):
        requests = patients.filter(patients.patient_id.isin(wanted))
        privacy.record_erasures(privacy.erasure_audit(requests, patients), str(tmp_path / "audit"))
    assert sorted(r.patient_id for r in spark.read.parquet(str(tmp_path / "audit")).collect()) == ["P1", "P2"]


def test_the_privacy_key_is_never_made_up(spark):
    before = spark.conf.get(privacy.KEY_SETTING, None)
    spark.conf.unset(privacy.KEY_SETTING)
    try:
        with pytest.raises(ValueError, match="privacy key"):
            privacy.session_key(spark)
    finally:
        if before:
            spark.conf.set(privacy.KEY_SETTING, before)


def test_auc_equals_comparison_of_all_pairs(spark):
    rows = [(g, i * 7 % 5 % 2, round((i * 37 % 50) / 50, 2)) for g in "ab" for i in range(60 if g == "a" else 9)]
    got = {r.site: r.auc for r in grouped_auc(spark.createDataFrame(rows, "site string, label int, probability double"),
                                              ["site"], ranges=4).collect()}
    for g in "ab":
        high = [p for s, y, p in rows if s == g and y]
        low = [p for s, y, p in rows if s == g and not y]
        wins = sum((h > x) + (h == x) / 2 for h in high for x in low)
        assert got[g] == pytest.approx(wins / len(high) / len(low))
