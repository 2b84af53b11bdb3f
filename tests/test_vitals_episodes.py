import datetime as dt
import json
import random

from carelake.streaming import vitals

START = dt.datetime(2024, 5, 1, 12, 0)


def message(offset, patient, seconds, **fields):
    """A made-up monitor message."""
    at = START + dt.timedelta(seconds=seconds)
    return (0, offset, at, "bed", json.dumps({"patient_id": patient, "timestamp": at.isoformat() + "Z", **fields}))


def test_alerts_join_into_episodes(spark):
    rng = random.Random(5)
    plain = [(p, rng.randrange(0, 40_000, 60), rng.choice([155, 160, 171])) for p in "AB" for _ in range(60)]
    rows = [message(i, p, at, heart_rate=rate) for i, (p, at, rate) in enumerate(plain)]
    rows += [(0, 900 + i, *r[2:]) for i, r in enumerate(rows[:20])]  # re-sent
    rows += [message(990, None, 0, heart_rate=200), message(991, "C", 0, spo2=80.5), message(992, "C", 600, spo2=85.0),
             message(993, "C", 1201, spo2=86.0)]
    rng.shuffle(rows)
    want = {("C", "HYPOXIA_CRITICAL", 0, 600, 2, 80.5), ("C", "HYPOXIA_CRITICAL", 1201, 1201, 1, 86.0),
            ("C", "HYPOXIA_WARNING", 0, 600, 2, 80.5), ("C", "HYPOXIA_WARNING", 1201, 1201, 1, 86.0)}
    for p in "AB":
        group = []
        for at, rate in [*sorted({(at, rate) for q, at, rate in plain if q == p}), (10**9, 0)]:
            if group and at - group[-1][0] > 600:
                want.add((p, "CRITICAL_TACHYCARDIA", group[0][0], group[-1][0], len(group), float(max(r for _, r in group))))
                group = []
            group.append((at, rate))
    got = vitals.alert_episodes(spark.createDataFrame(rows, vitals.FEED_SCHEMA)).collect()
    since = lambda t: int((t - START).total_seconds())
    assert {(r.patient_id, r.alert_type, since(r.episode_start), since(r.episode_end), r.alerts, r.worst_value) for r in got} == want
    assert len(got) == len(want)


def test_a_large_file_arrives_in_portions_also_after_a_stop(spark, tmp_path):
    """Made-up messages: one file of 250, portions of 100, then a second file."""
    def land(first, count):
        rows = [message(i, "A", i, heart_rate=80) for i in range(first, first + count)]
        spark.createDataFrame(rows, vitals.FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/feed")

    def drain():
        vitals.start_portions(spark, f"{tmp_path}/feed", f"{tmp_path}/portions", f"{tmp_path}/seen", 100, once=True).awaitTermination()
        query = vitals.start_ingest(vitals.vitals_source(spark, f"{tmp_path}/portions"), f"{tmp_path}/table", f"{tmp_path}/ckpt", once=True)
        query.awaitTermination()
        return [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]]

    land(0, 250)
    assert sorted(drain()) == [50, 100, 100]
    land(250, 120)
    assert sorted(drain()) == [20, 100]
    assert sorted(r.msg_offset for r in spark.read.parquet(f"{tmp_path}/table").collect()) == list(range(370))
