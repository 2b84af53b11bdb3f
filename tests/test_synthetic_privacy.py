import numpy as np
import pytest
from pyspark.sql import functions as F

from carelake.operators import synthetic
from carelake.sources.tables import Tables


def test_every_row_is_compared_with_all_real_ones(spark):
    """Made-up rows; the last synthetic one copies a real patient."""
    rng = np.random.default_rng(3)
    names = synthetic.NUMERIC
    real, synth = rng.normal(size=(900, len(names))), rng.normal(size=(700, len(names))) * 3
    synth[-1] = real[5]
    kind = ", ".join(f"{c} double" for c in names)
    frame = lambda x: spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(x)], f"synthetic_id long, {kind}")
    got = synthetic.synthetic_privacy(frame(real), frame(synth)).first()
    z = lambda x: (x - real.mean(0)) / real.std(0)
    nearest = np.sqrt(((z(synth)[:, None] - z(real)) ** 2).sum(-1)).min(1)
    assert nearest[-1] == 0 and got.mean_distance == pytest.approx(nearest.mean())
    assert got.risk_pct == pytest.approx(100 * (nearest < 0.5).mean()) and got.risk_pct > 0


def test_shared_rows_keep_their_distance(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    real = synthetic.profile_input(t.admissions, t.patients).persist()
    far = synthetic.shareable(real, synthetic.synthesizer_profile(real), 300, str(tmp_path)).persist()
    assert 200 < far.count() < 400 and far.select("synthetic_id").distinct().count() == far.count()
    score = synthetic.synthetic_privacy(real, far).first()
    assert score.risk_pct == 0 and score.privacy_status == "PASS"
    assert score.mean_distance == pytest.approx(synthetic.privacy_score(far).first().mean_distance)


def test_rows_in_the_cell_of_a_real_one_need_no_search(spark):
    """Made-up rows: most synthetic ones lie in the midst of real ones, where no distance has to be looked up."""
    names = synthetic.NUMERIC
    frame = lambda n, seed, wide: spark.range(n).select(F.col("id").alias("synthetic_id"), *[
        (F.rand(seed + i) * wide).alias(c) for i, c in enumerate(names)])
    real, synth = frame(30_000, 1, 1.0).persist(), frame(2_000, 9, 1.1).persist()
    left = synthetic.beyond_shared_cells(real, synth, 1.0).select("synthetic_id")
    near = synthetic.nearest_real(real, synth).where("distance < 1")
    dropped = synth.select("synthetic_id").exceptAll(left)
    assert dropped.exceptAll(near.select("synthetic_id")).count() == 0 and 0 < left.count() < 1_000
