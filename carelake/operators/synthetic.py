"""Synthetic patient-admission data: a profile of the real rows, a generator, and privacy and fidelity scores.

The profile is a handful of aggregates (moments, percentiles, null rates,
category frequencies, pairwise correlations). Generation runs on
``spark.range`` with hash-seeded normal draws correlated through a Cholesky
factor and clipped to the 5th-95th percentile; categories are drawn
independently from their frequencies. Privacy compares every synthetic row with
the nearest real one, and rows that are too near are not shared; fidelity is the
two-sample Kolmogorov-Smirnov statistic per column.
"""

from __future__ import annotations

import hashlib
import math
import os

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carelake.functions.common import DEFAULT_AS_OF, elapsed_days, fractional_years
from carelake.operators.cleaning import current_patients
from carelake.operators.imputation import in_blocks, nearest_donors
from carelake.session import checkpoint_dir, work_dir
from carelake.sources.tables import Tables, once

NUMERIC = ["age", "icu_hours", "actual_cost", "length_of_stay"]
CATEGORICAL = ["gender", "insurance_plan_type", "admission_type", "ward"]
RISK_DISTANCE = 0.5  # standard units; a synthetic row nearer than this to a real one may give it away


def profile_input(admissions: DataFrame, patients: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Admission rows (copies once) with the latest patient row's age and gender."""
    a = once(admissions, "admissions", "patient_id", "icu_hours", "actual_cost", "admit_date", "discharge_date",
             "admission_type", "ward")
    p = current_patients(patients, as_of, ["dob", "insurance_plan_type"])
    g = once(patients, "patients", "gender").groupBy("patient_id").agg(
        F.max_by("gender", F.struct(F.col("updated_at").isNotNull(), "updated_at")).alias("gender"))
    j = a.join(p, "patient_id", "left").join(g, "patient_id", "left")
    return j.select(fractional_years(F.col("dob"), as_of).alias("age"), F.col("icu_hours").cast("double").alias("icu_hours"),
                    F.col("actual_cost").cast("double").alias("actual_cost"),
                    elapsed_days("admit_date", "discharge_date").cast("double").alias("length_of_stay"),
                    "gender", "insurance_plan_type", "admission_type", "ward")


def synthesizer_profile(rows: DataFrame, numeric=NUMERIC, categorical=CATEGORICAL) -> DataFrame:
    """(column_name, stat, category, value) rows: moments, percentiles, null rates, frequencies, correlations."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in numeric:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_samp(c).alias(f"{c}__std"), F.min(c).alias(f"{c}__min"),
                 F.max(c).alias(f"{c}__max"), F.percentile(F.col(c), [0.05, 0.95]).alias(f"{c}__q"),
                 F.count_if(F.col(c).isNull()).alias(f"{c}__nulls")]
    for i, a in enumerate(numeric):
        for b in numeric[i + 1:]:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            xa, xb = F.when(both, F.col(a)), F.when(both, F.col(b))
            aggs.append(F.try_divide(F.covar_samp(xa, xb), F.stddev_samp(xa) * F.stddev_samp(xb)).alias(f"{a}__{b}__r"))
    g = rows.agg(*aggs)
    stats = []
    for c in numeric:
        def st(name, v):
            return F.struct(F.lit(c).alias("column_name"), F.lit(name).alias("stat"),
                            F.lit(None).cast("string").alias("category"), v.cast("double").alias("value"))
        stats += [st("mean", F.col(f"{c}__mean")), st("std", F.col(f"{c}__std")), st("min", F.col(f"{c}__min")),
                  st("max", F.col(f"{c}__max")), st("p05", F.col(f"{c}__q")[0]), st("p95", F.col(f"{c}__q")[1]),
                  st("null_rate", F.col(f"{c}__nulls") / F.col("_n"))]
    for i, a in enumerate(numeric):
        for b in numeric[i + 1:]:
            for x, y in ((a, b), (b, a)):
                stats.append(F.struct(F.lit(x).alias("column_name"), F.lit("corr").alias("stat"),
                                      F.lit(y).alias("category"), F.col(f"{a}__{b}__r").alias("value")))
    numeric_rows = g.select(F.inline(F.array(*stats)))
    total = rows.agg(F.count(F.lit(1))).scalar()
    freq = None
    for c in categorical:
        f = rows.groupBy(F.col(c).cast("string").alias("category")).agg(F.count(F.lit(1)).alias("k")).select(
            F.lit(c).alias("column_name"), F.lit("freq").alias("stat"), "category", (F.col("k") / total).alias("value"))
        freq = f if freq is None else freq.unionByName(f)
    return numeric_rows.unionByName(freq)


SYNTHESIZER_PROFILE_SQL = """
WITH a AS (SELECT DISTINCT admission_id, patient_id, icu_hours, actual_cost, admit_date, discharge_date, admission_type, ward
           FROM admissions),
p AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY patient_id ORDER BY updated_at DESC NULLS LAST) AS rn
                     FROM patients WHERE patient_id IS NOT NULL) WHERE rn = 1),
r AS (SELECT datediff('day', CASE WHEN regexp_full_match(p.dob, '\\d{4}-\\d{2}-\\d{2}') THEN TRY_CAST(p.dob AS DATE) END,
                      DATE '2024-12-31') / 365.25 AS age,
             CAST(icu_hours AS DOUBLE) AS icu_hours, CAST(actual_cost AS DOUBLE) AS actual_cost,
             CAST(FLOOR((epoch_us(discharge_date) - epoch_us(admit_date)) / 86400000000.0) AS DOUBLE) AS length_of_stay,
             p.gender, p.insurance_plan_type, a.admission_type, a.ward
      FROM a LEFT JOIN p ON a.patient_id = p.patient_id),
n AS (SELECT 'age' AS c, age AS v FROM r UNION ALL SELECT 'icu_hours', icu_hours FROM r
      UNION ALL SELECT 'actual_cost', actual_cost FROM r UNION ALL SELECT 'length_of_stay', length_of_stay FROM r),
s AS (SELECT c, AVG(v) AS mean, STDDEV_SAMP(v) AS std, MIN(v) AS mn, MAX(v) AS mx, quantile_cont(v, 0.05) AS p05,
             quantile_cont(v, 0.95) AS p95, COUNT(*) FILTER (WHERE v IS NULL) * 1.0 / COUNT(*) AS nr FROM n GROUP BY c),
k AS (SELECT 'gender' AS c, CAST(gender AS VARCHAR) AS cat FROM r UNION ALL SELECT 'insurance_plan_type', insurance_plan_type FROM r
      UNION ALL SELECT 'admission_type', admission_type FROM r UNION ALL SELECT 'ward', ward FROM r),
pairs AS (
  SELECT 'age' AS a, 'icu_hours' AS b, age AS x, icu_hours AS y FROM r UNION ALL SELECT 'age', 'actual_cost', age, actual_cost FROM r
  UNION ALL SELECT 'age', 'length_of_stay', age, length_of_stay FROM r UNION ALL SELECT 'icu_hours', 'actual_cost', icu_hours, actual_cost FROM r
  UNION ALL SELECT 'icu_hours', 'length_of_stay', icu_hours, length_of_stay FROM r
  UNION ALL SELECT 'actual_cost', 'length_of_stay', actual_cost, length_of_stay FROM r),
cr AS (SELECT a, b, CASE WHEN STDDEV_SAMP(x) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) > 0
                          AND STDDEV_SAMP(y) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) > 0
                         THEN COVAR_SAMP(x, y) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL)
                              / (STDDEV_SAMP(x) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL)
                                 * STDDEV_SAMP(y) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL)) END AS r
       FROM pairs GROUP BY a, b)
SELECT c AS column_name, 'mean' AS stat, CAST(NULL AS VARCHAR) AS category, mean AS value FROM s
UNION ALL SELECT c, 'std', NULL, std FROM s UNION ALL SELECT c, 'min', NULL, mn FROM s UNION ALL SELECT c, 'max', NULL, mx FROM s
UNION ALL SELECT c, 'p05', NULL, p05 FROM s UNION ALL SELECT c, 'p95', NULL, p95 FROM s UNION ALL SELECT c, 'null_rate', NULL, nr FROM s
UNION ALL SELECT a, 'corr', b, r FROM cr UNION ALL SELECT b, 'corr', a, r FROM cr
UNION ALL SELECT c, 'freq', cat, COUNT(*) * 1.0 / (SELECT COUNT(*) FROM r) FROM k GROUP BY c, cat
"""


def run_synthesizer_profile(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return synthesizer_profile(profile_input(t.admissions, t.patients))


def _uniform(seed: int, *parts):
    """A seeded uniform in (0, 1) from a hash of the row id and the draw's parts."""
    h = F.xxhash64(F.col("id"), *[F.lit(p) for p in parts], F.lit(seed))
    return (F.pmod(h, F.lit(1 << 40)).cast("double") + 0.5) / float(1 << 40)


def _profile_dict(profile: DataFrame) -> dict:
    out = {}
    for r in profile.collect():
        out.setdefault(r.column_name, {}).setdefault(r.stat, {})[r.category] = r.value
    return out


def synthesize(profile: DataFrame, n: int, seed: int = 17, numeric=NUMERIC, categorical=CATEGORICAL,
               boost: dict | None = None) -> DataFrame:
    """``n`` synthetic rows from a profile; ``boost`` {column: (value, extra_rows)} enlarges a rare subgroup."""
    spark = profile.sparkSession
    prof = _profile_dict(profile)
    k = len(numeric)
    corr = np.eye(k)
    for i, a in enumerate(numeric):
        for j, b in enumerate(numeric):
            if i != j:
                v = prof[a].get("corr", {}).get(b)
                corr[i, j] = v if v is not None and not math.isnan(v) else 0.0
    w, v = np.linalg.eigh((corr + corr.T) / 2)
    chol = np.linalg.cholesky(v @ np.diag(np.clip(w, 1e-6, None)) @ v.T)
    extra = sum(e for _, e in (boost or {}).values())
    base = spark.range(n + extra)
    z = [F.sqrt(-2 * F.log(_uniform(seed, "z1", i))) * F.cos(2 * math.pi * _uniform(seed, "z2", i)) for i in range(k)]
    cols = []
    for i, c in enumerate(numeric):
        st = {s: prof[c][s][None] for s in ("mean", "std", "p05", "p95", "null_rate")}
        x = sum(float(chol[i, j]) * z[j] for j in range(i + 1))
        val = F.lit(st["mean"] or 0.0) + F.lit(st["std"] or 0.0) * x
        val = F.least(F.greatest(val, F.lit(st["p05"])), F.lit(st["p95"])) if st["p05"] is not None else val
        cols.append(F.when(_uniform(seed, "null", i) < (st["null_rate"] or 0.0), F.lit(None).cast("double"))
                    .otherwise(val).alias(c))
    for i, c in enumerate(categorical):
        freqs = sorted(prof[c]["freq"].items(), key=lambda kv: (kv[0] is None, kv[0] or ""))
        u = _uniform(seed, "cat", i)
        acc, expr = 0.0, None
        for cat, f in freqs:
            acc += f
            expr = F.when(u < acc, F.lit(cat)) if expr is None else expr.when(u < acc, F.lit(cat))
        expr = expr.otherwise(F.lit(freqs[-1][0])) if expr is not None else F.lit(None)
        if boost and c in boost:
            value, _extra = boost[c]
            expr = F.when(F.col("id") >= n, F.lit(value)).otherwise(expr)
        cols.append(expr.cast("string").alias(c))
    return base.select(F.col("id").alias("synthetic_id"), *cols)


def _standard(real: DataFrame, numeric):
    """For each column, its value in standard units of the real rows; 0 where it is null."""
    st = real.agg(*[F.struct(F.avg(c).alias("m"), F.stddev_pop(c).alias("s")).alias(c) for c in numeric]).first()
    return [F.coalesce((F.col(c) - (st[c]["m"] or 0.0)) / (st[c]["s"] or 1.0), F.lit(0.0)).cast("double") for c in numeric]


def nearest_real(real: DataFrame, synth: DataFrame, numeric=NUMERIC) -> DataFrame:
    """``synthetic_id, distance``: how far each synthetic row is from the nearest real one after standardising.

    Real rows have one value more than synthetic ones, so each synthetic row looks for the real row to take it from.
    """
    checkpoint_dir(real.sparkSession)
    values = _standard(real, numeric)

    def standard(df, name, last):
        return df.select(name.cast("string").alias("patient_id"), F.array(*values, F.lit(last).cast("double")).alias("v"))

    both = standard(real, -1 - F.monotonically_increasing_id(), 0.0).unionByName(standard(synth, F.col("synthetic_id"), None)).checkpoint()
    rows = in_blocks(both, len(numeric) + 1).checkpoint()
    shrink = (len(numeric) / (len(numeric) + 1)) ** 0.5  # distances are stretched for the value that is missing
    return nearest_donors(rows, len(numeric) + 1, 1).select(
        F.col("patient_id").cast("long").alias("synthetic_id"), (F.col("distance") * shrink).alias("distance"))


def beyond_shared_cells(real: DataFrame, synth: DataFrame, distance: float, numeric=NUMERIC) -> DataFrame:
    """The synthetic rows without those that share a cell with a real row, where any two rows are nearer than ``distance``."""
    side = distance / len(numeric) ** 0.5 * (1 - 1e-9)
    cell = F.array(*[F.floor(v / side) for v in _standard(real, numeric)])
    return synth.withColumn("cell", cell).join(real.select(cell.alias("cell")).distinct(), "cell", "left_anti").drop("cell")


def privacy_score(distances: DataFrame, risk_distance: float = RISK_DISTANCE) -> DataFrame:
    """Mean distance to the nearest real row, the share of synthetic rows that are too near, and a score from both."""
    g = distances.agg(F.avg("distance").alias("mean_distance"), F.try_divide(
        F.count_if(F.col("distance") < risk_distance) * 100.0, F.count(F.lit(1))).alias("risk_pct"))
    score = F.least(F.lit(100.0), 20 * F.col("mean_distance") + 0.8 * (100 - F.col("risk_pct")))
    return g.select("mean_distance", "risk_pct", score.alias("privacy_score"),
                    F.when(score > 50, "PASS").otherwise("FAIL").alias("privacy_status"))


def synthetic_privacy(real: DataFrame, synth: DataFrame, numeric=NUMERIC, risk_distance: float = RISK_DISTANCE) -> DataFrame:
    """The :func:`privacy_score` of every synthetic row against every real one."""
    return privacy_score(nearest_real(real, synth, numeric), risk_distance)


def shareable(real: DataFrame, profile: DataFrame, n: int, path: str, risk_distance: float = RISK_DISTANCE, most: int = 10) -> DataFrame:
    """About ``n`` synthetic rows with their ``distance``, none nearer than ``risk_distance`` to a real one.

    Rows that are too near are left out. A second draw, sized by the share that was kept in the first, makes up for them;
    it has at most ``most`` times ``n`` rows, so where real rows lie everywhere fewer rows come back, or none. Both draws
    are stored under ``path``.
    """
    spark, kept, wanted, first = real.sparkSession, 0, n, 0
    for draw in range(2):
        rows = synthesize(profile, wanted, seed=17 + draw).withColumn("synthetic_id", F.col("synthetic_id") + first)
        far = nearest_real(real, beyond_shared_cells(real, rows, risk_distance)).where(F.col("distance") >= risk_distance)
        rows.join(far, "synthetic_id").write.mode("overwrite").parquet(f"{path}/draw={draw}")
        kept = spark.read.parquet(f"{path}/draw={draw}").count()
        first = wanted
        wanted = min(most * n, -(-(n - kept) * n // kept)) if kept else most * n
        if kept == n:
            return spark.read.parquet(f"{path}/draw=0")
    return spark.read.parquet(f"{path}/draw=0", f"{path}/draw=1")


def synthetic_fidelity(real: DataFrame, synth: DataFrame, numeric=NUMERIC, grid: int = 1000) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov statistic per column on a pooled quantile grid; fidelity = (1 - mean) x 100."""
    parts = []
    for c in numeric:
        pooled = real.select(F.col(c).alias("v"), F.lit(0).alias("src")).unionByName(
            synth.select(F.col(c).alias("v"), F.lit(1).alias("src"))).where(F.col("v").isNotNull())
        q = pooled.agg(F.percentile_approx("v", [i / grid for i in range(1, grid)], 10 * grid).alias("q")).first()["q"]
        splits = [-float("inf")] + sorted(set(q or [])) + [float("inf")]
        b = Bucketizer(splits=splits, inputCol="v", outputCol="bucket").transform(pooled)
        counts = b.groupBy("bucket").agg(F.count_if(F.col("src") == 0).alias("r"), F.count_if(F.col("src") == 1).alias("s"))
        w = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
        totals = counts.select(F.sum("r").over(w).alias("cr"), F.sum("s").over(w).alias("cs"),
                               F.sum("r").over(Window.partitionBy()).alias("nr"), F.sum("s").over(Window.partitionBy()).alias("ns"))
        parts.append(totals.agg(F.max(F.abs(F.col("cr") / F.col("nr") - F.col("cs") / F.col("ns"))).alias("ks")).select(
            F.lit(c).alias("column_name"), "ks"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("*", ((1 - F.avg("ks").over(Window.partitionBy())) * 100).alias("fidelity_score"))


def run_synthetic_patients(spark: SparkSession, root: str) -> DataFrame:
    """About as many synthetic rows as real ones, none too near to a real one, stored with their privacy and fidelity scores."""
    t = Tables(spark, root)
    real = profile_input(t.admissions, t.patients).persist()
    profile = synthesizer_profile(real)
    base = work_dir(spark, "synthetic/" + hashlib.sha1(os.path.abspath(root).encode()).hexdigest()[:12])
    far = shareable(real, profile, real.count(), base + "/draws")
    privacy_score(far).write.mode("overwrite").parquet(base + "/privacy")
    far.drop("distance").write.mode("overwrite").parquet(base + "/rows")
    stored = spark.read.parquet(base + "/rows")
    synthetic_fidelity(real, stored).write.mode("overwrite").parquet(base + "/fidelity")
    real.unpersist()
    return stored
