"""Data-quality checks, suites, summaries, the load gate, key integrity and freshness.

Every check family on a table compiles to one aggregate over the table (one
scan, one row of partial results), which is then unpivoted into one result
row per check with ``inline``. Only top offenders need a second, grouped pass.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carelake.functions.common import DEFAULT_AS_OF, date_lit, elapsed_days, fractional_years, rdiv, ts_lit
from carelake.session import input_dir
from carelake.sources.tables import Tables
from carelake.streaming.vitals import parse_vitals

VITALS = "vitals_feed"

# (table, column, max null percent)
NOT_NULL_CHECKS = [
    ("patients", "patient_id", 0.0), ("patients", "first_name", 0.5), ("patients", "last_name", 0.5),
    ("patients", "dob", 0.0), ("patients", "gender", 0.0),
    ("admissions", "admission_id", 0.0), ("admissions", "patient_id", 0.0), ("admissions", "hospital_id", 0.0),
    ("admissions", "admit_date", 0.0),
    ("lab_results", "result_id", 0.0), ("lab_results", "patient_id", 0.0), ("lab_results", "test_name", 0.0),
    ("lab_results", "result_value", 2.0),
    ("diagnoses", "diagnosis_id", 0.0), ("diagnoses", "patient_id", 0.0), ("diagnoses", "icd10_code", 0.0),
    ("diagnoses", "disease_name", 0.0),
    (VITALS, "patient_id", 0.0), (VITALS, "event_timestamp", 0.0),
]

UNIQUE_CHECKS = [("patients", "patient_id"), ("admissions", "admission_id"), ("lab_results", "result_id"),
                 ("diagnoses", "diagnosis_id")]

# (table, column, allowed values), limit is a fraction of all rows
VALUE_SET_CHECKS = [
    ("patients", "gender", ["M", "F", "O"]),
    ("patients", "blood_group", ["A+", "A-", "B+", "B-", "AB+", "AB-", "O+", "O-"]),
    ("admissions", "admission_type", ["Emergency", "Elective", "Urgent", "Maternity", "Transfer"]),
    ("lab_results", "abnormal_flag", ["Normal", "H", "L", "HH", "LL", "A"]),
    ("lab_results", "result_status", ["Final", "Preliminary", "Corrected", "Cancelled"]),
    ("diagnoses", "severity", ["Mild", "Moderate", "Severe", "Critical"]),
    ("diagnoses", "diagnosis_type", ["Primary", "Secondary", "Comorbidity", "Complication"]),
]
VALUE_SET_LIMIT = 0.01

# (table, column, lo, hi, limit fraction)
RANGE_CHECKS = [
    ("patients", "age", 0, 120, 0.01), ("admissions", "length_of_stay", 0, 365, 0.001),
    (VITALS, "heart_rate", 10, 250, 0.01), (VITALS, "blood_pressure_sys", 40, 300, 0.01),
    (VITALS, "spo2", 50, 100, 0.01), (VITALS, "temperature", 25, 45, 0.01), (VITALS, "respiration_rate", 0, 100, 0.01),
]

# (table, column, typed): text columns must read as ISO dates
DATE_CHECKS = [("patients", "dob", False), ("patients", "registration_date", False), ("admissions", "admit_date", True),
               ("lab_results", "collection_datetime", True), ("diagnoses", "diagnosis_date", True)]

ICD10_PATTERN = r"^[A-Z]\d{2}(\.\d{1,4})?$"
PATTERN_CHECKS = [("diagnoses", "icd10_code", "icd10_format", ICD10_PATTERN, 0.01)]

# (table, column, expected mean, tolerance percent)
MEAN_CHECKS = [("patients", "age", 52.0, 20.0), ("admissions", "length_of_stay", 5.0, 50.0),
               ("admissions", "readmission_within_30d", 0.15, 60.0), (VITALS, "heart_rate", 78.0, 30.0),
               (VITALS, "spo2", 97.0, 10.0)]

SUITE_TABLES = ["patients", "admissions", "lab_results", "diagnoses", VITALS]

ISO_DATE_TEXT = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?)?$"


def check_frames(frames: dict, as_of=DEFAULT_AS_OF) -> dict:
    """The rows each suite checks: tables as stored plus the derived check columns."""
    out = {}
    if "patients" in frames:
        p = frames["patients"]
        dob = F.when(F.col("dob").rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date("dob", "yyyy-MM-dd"))
        out["patients"] = p.withColumn("age", fractional_years(dob, as_of))
    if "admissions" in frames:
        out["admissions"] = frames["admissions"].withColumn("length_of_stay", elapsed_days("admit_date", "discharge_date"))
    for t in ("lab_results", "diagnoses"):
        if t in frames:
            out[t] = frames[t]
    if VITALS in frames:
        out[VITALS] = parse_vitals(frames[VITALS])
    return out


class _AggregateHub:
    """Serves every check family's counters on a table from one shared aggregate of that table.

    Families ask for named aggregate expressions through :meth:`agg`. In a suite
    run the hub first records all requests (planning only, nothing runs), then
    builds one aggregate per table and hands each family a projection of it;
    identical aggregate sub-plans are reused, so each table is scanned once.
    """

    def __init__(self):
        self.mode = "record"
        self.wanted: dict = {}
        self.shared: dict = {}
        self.counted: dict = {}  # the same counters as plain rows

    def agg(self, table: str, df: DataFrame, named: dict):
        if self.mode == "serve" and table in self.shared:
            return self.shared[table].select(*named)
        self.wanted.setdefault(table, {}).update(named)
        return None  # recording only: the family builds no result in this pass

    def build(self, frames: dict):
        # one aggregate job per table, submitted together; each single row becomes a local relation
        def one(item):
            t, named = item
            g = frames[t].agg(*[e.alias(n) for n, e in named.items()])
            row = g.first()
            # the row as JVM literals: a one-row relation with no Python-side data behind it
            self.counted[t] = row
            return t, frames[t].sparkSession.range(1).select(
                *[F.lit(row[f.name]).cast(f.dataType).alias(f.name) for f in g.schema.fields])

        with ThreadPoolExecutor(max_workers=max(1, len(self.wanted))) as pool:
            self.shared = dict(pool.map(one, self.wanted.items()))
        self.mode = "serve"


def _own_aggregate(table: str, df: DataFrame, named: dict) -> DataFrame:
    return df.agg(*[e.alias(n) for n, e in named.items()])


def _rows(parts):
    """Unpivot a one-row aggregate: ``parts`` are struct columns, one per check."""
    return F.inline(F.array(*parts))


def not_null_checks(frames: dict, checks=NOT_NULL_CHECKS, agg=_own_aggregate) -> DataFrame:
    results = []
    for table in dict.fromkeys(t for t, _, _ in checks):
        if table not in frames:
            continue
        df = frames[table]
        specs = [(c, lim) for t, c, lim in checks if t == table]
        named = {"_n": F.count(F.lit(1))}
        named.update({f"_z_{c}": F.count_if(F.col(c).isNull()) for c, _ in specs if c in df.columns})
        g = agg(table, df, named)
        if g is None:
            continue
        parts = []
        for c, lim in specs:
            if c in df.columns:
                value = rdiv(F.col(f"_z_{c}"), F.col("_n"), 3, 100)
                status = F.when(value <= lim, "PASS").when(value <= 3 * lim, "WARN").otherwise("FAIL")
            else:
                value, status = F.lit(None).cast("double"), F.lit("FAIL")
            parts.append(F.struct(F.lit(table).alias("table_name"), F.lit(f"not_null__{c}").alias("check_name"),
                                  F.lit(c).alias("column_name"), status.alias("status"), value.alias("value"),
                                  F.lit(float(lim)).alias("threshold")))
        results.append(g.select(_rows(parts)))
    return _union(results)


def unique_checks(frames: dict, checks=UNIQUE_CHECKS, agg=_own_aggregate) -> DataFrame:
    results = []
    for table, c in checks:
        if table not in frames:
            continue
        df = frames[table]
        if c not in df.columns:
            g = df.sparkSession.range(1).select(F.lit(None).cast("double").alias("value"), F.lit("FAIL").alias("status"))
        else:
            g = agg(table, df, {"_n": F.count(F.lit(1)), f"_d_{c}": F.count_distinct(F.col(c))})
            if g is None:
                continue
            g = g.select((F.col("_n") - F.col(f"_d_{c}")).alias("dup"), F.col(f"_d_{c}").alias("d"))
            g = g.select(F.when(F.col("dup") == 0, F.col("d")).otherwise(F.col("dup")).cast("double").alias("value"),
                         F.when(F.col("dup") == 0, "PASS").otherwise("FAIL").alias("status"))
        results.append(g.select(F.lit(table).alias("table_name"), F.lit(f"unique__{c}").alias("check_name"),
                                F.lit(c).alias("column_name"), "status", "value",
                                F.lit(None).cast("double").alias("threshold")))
    return _union(results)


def value_set_checks(frames: dict, checks=VALUE_SET_CHECKS, agg=_own_aggregate, limit: float = VALUE_SET_LIMIT, top: int = 5,
                     counted=None) -> DataFrame:
    """Share of values outside their set. ``counted`` holds counters that are known by table: only columns with any such
    value are then read again for the most frequent ones."""
    results = []
    for table, c, allowed in checks:
        if table not in frames:
            continue
        df = frames[table]
        name = f"value_set__{c}"
        base = [F.lit(table).alias("table_name"), F.lit(name).alias("check_name"), F.lit(c).alias("column_name")]
        if c not in df.columns:
            results.append(df.sparkSession.range(1).select(
                *base, F.lit("FAIL").alias("status"), F.lit(None).cast("double").alias("value"),
                F.lit(limit).alias("threshold"), F.create_map().cast("map<string,bigint>").alias("top_offenders")))
            continue
        bad = F.col(c).isNotNull() & ~F.col(c).isin(*allowed)
        g = agg(table, df, {"_n": F.count(F.lit(1)), f"_vs_{c}": F.count_if(bad)})
        if g is None:
            continue
        value = rdiv(F.col(f"_vs_{c}"), F.col("_n"), 3, 100)
        row = g.select(*base, F.when(value <= limit * 100, "PASS").otherwise("FAIL").alias("status"), value.alias("value"),
                       F.lit(limit).alias("threshold"))
        none = F.create_map().cast("map<string,bigint>")
        if counted and not counted[table][f"_vs_{c}"]:
            results.append(row.withColumn("top_offenders", none))
            continue
        offenders = (df.where(bad).groupBy(F.col(c).cast("string").alias("k")).agg(F.count(F.lit(1)).alias("cnt"))
                     .orderBy(F.col("cnt").desc(), F.col("k")).limit(top)
                     .agg(F.map_from_entries(F.collect_list(F.struct("k", "cnt"))).alias("m")))
        row = row.withColumn("top_offenders", offenders.scalar())
        row = row.withColumn("top_offenders", F.when(F.col("status") == "PASS", none).otherwise(
            F.coalesce(F.col("top_offenders"), none)))
        results.append(row)
    return _union(results)


def range_checks(frames: dict, checks=RANGE_CHECKS, agg=_own_aggregate) -> DataFrame:
    results = []
    for table in dict.fromkeys(t for t, *_ in checks):
        if table not in frames:
            continue
        df = frames[table]
        specs = [s for s in checks if s[0] == table]
        named = {"_n": F.count(F.lit(1))}
        for _, c, lo, hi, _lim in specs:
            if c not in df.columns:
                continue
            v = F.col(c).cast("double")
            named.update({f"_n_{c}": F.count(v), f"_o_{c}": F.count_if((v < lo) | (v > hi)), f"_min_{c}": F.min(v),
                          f"_max_{c}": F.max(v), f"_avg_{c}": F.avg(v)})
            if dict(df.dtypes)[c] in ("int", "bigint", "smallint", "tinyint"):
                named[f"_s_{c}"] = F.sum(F.col(c).cast("bigint"))
        g = agg(table, df, named)
        if g is None:
            continue
        parts = []
        for _, c, lo, hi, lim in specs:
            base = [F.lit(table).alias("table_name"), F.lit(f"range__{c}").alias("check_name"), F.lit(c).alias("column_name")]
            if c not in df.columns:
                nul = F.lit(None).cast("double")
                parts.append(F.struct(*base, F.lit("FAIL").alias("status"), nul.alias("value"), F.lit(lim).alias("threshold"),
                                      nul.alias("min_value"), nul.alias("max_value"), nul.alias("mean_value"),
                                      F.lit(None).cast("bigint").alias("violations")))
                continue
            n, o = F.col(f"_n_{c}"), F.col(f"_o_{c}")
            value = F.coalesce(rdiv(o, n, 3, 100), F.lit(0.0))
            mean = rdiv(F.col(f"_s_{c}"), n, 2) if f"_s_{c}" in g.columns else F.round(F.col(f"_avg_{c}"), 2)
            parts.append(F.struct(*base, F.when(value <= lim * 100, "PASS").otherwise("FAIL").alias("status"),
                                  value.alias("value"), F.lit(float(lim)).alias("threshold"),
                                  F.col(f"_min_{c}").alias("min_value"), F.col(f"_max_{c}").alias("max_value"),
                                  mean.alias("mean_value"), o.cast("bigint").alias("violations")))
        results.append(g.select(_rows(parts)))
    return _union(results)


def _parses(c: str, typed: bool):
    if typed:
        return F.col(c).isNotNull()
    text = F.col(c)
    return F.coalesce(text.rlike(ISO_DATE_TEXT) & F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd").isNotNull(),
                      F.lit(False))


def date_format_checks(frames: dict, checks=DATE_CHECKS, agg=_own_aggregate) -> DataFrame:
    results = []
    for table in dict.fromkeys(t for t, _, _ in checks):
        if table not in frames:
            continue
        df = frames[table]
        specs = [(c, typed) for t, c, typed in checks if t == table]
        named = {"_n": F.count(F.lit(1))}
        named.update({f"_f_{c}": F.count_if(~_parses(c, typed)) for c, typed in specs if c in df.columns})
        g = agg(table, df, named)
        if g is None:
            continue
        parts = []
        for c, _typed in specs:
            base = [F.lit(table).alias("table_name"), F.lit(f"date_format__{c}").alias("check_name"),
                    F.lit(c).alias("column_name")]
            if c not in df.columns:
                parts.append(F.struct(*base, F.lit("FAIL").alias("status"), F.lit(None).cast("double").alias("value")))
                continue
            f, n = F.col(f"_f_{c}"), F.col("_n")
            ok = f * 100 < n
            parts.append(F.struct(*base, F.when(ok, "PASS").otherwise("FAIL").alias("status"),
                                  F.when(ok, rdiv(n - f, n, 2, 100)).otherwise(rdiv(f, n, 2, 100)).alias("value")))
        results.append(g.select(_rows(parts)))
    return _union(results)


def pattern_checks(frames: dict, checks=PATTERN_CHECKS, agg=_own_aggregate) -> DataFrame:
    results = []
    for table, c, label, pattern, limit in checks:
        if table not in frames:
            continue
        df = frames[table]
        base = [F.lit(table).alias("table_name"), F.lit(f"pattern_{label}__{c}").alias("check_name"),
                F.lit(c).alias("column_name")]
        if c not in df.columns:
            results.append(df.sparkSession.range(1).select(*base, F.lit("FAIL").alias("status"),
                                                           F.lit(None).cast("double").alias("value"),
                                                           F.lit(limit).alias("threshold")))
            continue
        g = agg(table, df, {"_n": F.count(F.lit(1)),
                             f"_pt_{label}_{c}": F.count_if(~F.coalesce(F.col(c).rlike(pattern), F.lit(False)))})
        if g is None:
            continue
        value = rdiv(F.col(f"_pt_{label}_{c}"), F.col("_n"), 3, 100)
        results.append(g.select(*base, F.when(value <= limit * 100, "PASS").otherwise("FAIL").alias("status"),
                                value.alias("value"), F.lit(limit).alias("threshold")))
    return _union(results)


def mean_drift_checks(frames: dict, checks=MEAN_CHECKS, agg=_own_aggregate) -> DataFrame:
    results = []
    for table in dict.fromkeys(t for t, *_ in checks):
        if table not in frames:
            continue
        df = frames[table]
        specs = [s for s in checks if s[0] == table]
        named = {"_n": F.count(F.lit(1))}
        named.update({f"_m_{c}": F.avg(F.col(c).cast("double")) for _, c, _, _ in specs if c in df.columns})
        g = agg(table, df, named)
        if g is None:
            continue
        parts = []
        for _, c, expected, tol in specs:
            base = [F.lit(table).alias("table_name"), F.lit(f"stat_mean__{c}").alias("check_name"),
                    F.lit(c).alias("column_name")]
            if c not in df.columns:
                nul = F.lit(None).cast("double")
                parts.append(F.struct(*base, F.lit("FAIL").alias("status"), nul.alias("value"),
                                      F.lit(expected).alias("expected"), nul.alias("deviation_pct")))
                continue
            m = F.col(f"_m_{c}")
            dev = F.abs(m - expected) / F.lit(expected) * 100
            parts.append(F.struct(*base, F.when(dev <= tol, "PASS").otherwise("WARN").alias("status"),
                                  F.round(m, 3).alias("value"), F.lit(expected).alias("expected"),
                                  F.round(dev, 1).alias("deviation_pct")))
        results.append(g.select(_rows(parts)))
    return _union(results)


def _union(parts):
    parts = [p for p in parts if p is not None]
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def run_suites(frames: dict, as_of=DEFAULT_AS_OF) -> DataFrame:
    """All five suites as one result table: (table, check, column, status, value, threshold, details).

    The counters of every check on a table come from one shared aggregate of
    that table; only the top offending values need their own grouped queries.
    """
    cf = check_frames(frames, as_of)
    hub = _AggregateHub()
    for family in (not_null_checks, unique_checks, value_set_checks, range_checks, date_format_checks, pattern_checks,
                   mean_drift_checks):
        family(cf, agg=hub.agg)
    hub.build(cf)
    return _suite_rows(cf, hub)


def _suite_rows(cf: dict, hub: _AggregateHub) -> DataFrame:
    common = ["table_name", "check_name", "column_name", "status", "value", "threshold"]
    nn = not_null_checks(cf, agg=hub.agg).select(*common, F.lit(None).cast("string").alias("details"))
    uq = unique_checks(cf, agg=hub.agg).select(*common, F.lit(None).cast("string").alias("details"))
    vs = value_set_checks(cf, agg=hub.agg, counted=hub.counted).select(*common, F.to_json("top_offenders").alias("details"))
    rg = range_checks(cf, agg=hub.agg).select(*common, F.to_json(F.struct("min_value", "max_value", "mean_value", "violations"))
                                 .alias("details"))
    dt = date_format_checks(cf, agg=hub.agg).select(*common[:5], F.lit(None).cast("double").alias("threshold"),
                                       F.lit(None).cast("string").alias("details"))
    pt = pattern_checks(cf, agg=hub.agg).select(*common, F.lit(None).cast("string").alias("details"))
    md = mean_drift_checks(cf, agg=hub.agg).select(*common[:5], F.col("expected").alias("threshold"),
                                      F.to_json(F.struct("deviation_pct")).alias("details"))
    return _union([nn, uq, vs, rg, dt, pt, md])


def quality_summary(results: DataFrame, failed_tables=()) -> DataFrame:
    """Per-table and run-level ('ALL') check counts, score and overall status.

    ``failed_tables`` names tables whose suite could not run; each counts as one failed check.
    """
    s = F.col("status")
    per = results.groupBy("table_name").agg(F.count(F.lit(1)).alias("total_checks"), F.count_if(s == "PASS").alias("passed"),
                                            F.count_if(s == "WARN").alias("warned"), F.count_if(s == "FAIL").alias("failed"))
    if failed_tables:
        extra = results.sparkSession.createDataFrame([(t, 1, 0, 0, 1) for t in failed_tables],
                                                     "table_name string, total_checks bigint, passed bigint, warned bigint, failed bigint")
        per = per.unionByName(extra).groupBy("table_name").agg(*[F.sum(c).cast("bigint").alias(c) for c in
                                                                 ["total_checks", "passed", "warned", "failed"]])
    total = per.agg(*[F.sum(c).cast("bigint").alias(c) for c in ["total_checks", "passed", "warned", "failed"]]).select(
        F.lit("ALL").alias("table_name"), "*")
    rows = per.unionByName(total)
    return rows.select("table_name", "total_checks", "passed", "warned", "failed",
                       F.coalesce(rdiv("passed", "total_checks", 2, 100), F.lit(0.0)).alias("score"),
                       F.when(F.col("failed") > 0, "FAIL").otherwise("PASS").alias("overall_status"))


def failed_checks(results: DataFrame, failed_tables=()) -> DataFrame:
    """The checks that failed, each with its value and a text that tells what is wrong.

    Each of ``failed_tables``, whose suite could not run, gives one row without column and value.
    """
    told = F.concat_ws(" ", F.col("check_name"), F.lit("failed with value"), F.coalesce(F.col("value").cast("string"), F.lit("null")),
                       F.concat(F.lit("against "), F.col("threshold").cast("string")), F.col("details"))
    out = results.where(F.col("status") == "FAIL").select("table_name", "check_name", "column_name", "value", told.alias("details"))
    for name in failed_tables:
        out = out.union(results.sparkSession.range(1).select(
            F.lit(name), F.lit("suite"), F.lit(None).cast("string"), F.lit(None).cast("double"),
            F.lit(f"the checks of {name} could not run: there is no such table")))
    return out


def save_quality_report(results: DataFrame, summary: DataFrame, path: str, run_date=None) -> str:
    """Store the check results and summary together as a dated JSON report (one JSON line per row)."""
    stamp = (run_date or _dt.date.today()).strftime("%Y%m%d")
    out = f"{path.rstrip('/')}/dq_report_{stamp}"
    report = results.select(F.lit("check").alias("kind"), F.to_json(F.struct("*")).alias("row")).unionByName(
        summary.select(F.lit("summary").alias("kind"), F.to_json(F.struct("*")).alias("row")))
    report.coalesce(1).write.mode("overwrite").json(out)
    return out


REQUIRED_TABLES = ["patients", "admissions", "lab_results", "diagnoses"]


def quality_gate(summary: DataFrame, required=REQUIRED_TABLES) -> DataFrame:
    """Whether loading may go on: every required table has a summary row with no failed check."""
    spark = summary.sparkSession
    req = spark.createDataFrame([(t,) for t in required], "table_name string")
    j = req.join(summary.select("table_name", "failed"), "table_name", "left")
    rows = j.select("table_name", F.col("failed").isNotNull().alias("present"),
                    (F.col("failed").isNotNull() & (F.coalesce(F.col("failed"), F.lit(1)) == 0)).alias("table_passed"))
    return rows.select("*", F.bool_and("table_passed").over(Window.partitionBy()).alias("gate_passed"))


# (child table, child column, parent table, parent column)
FOREIGN_KEYS = [
    *[(t, "patient_id", "patients", "patient_id") for t in
      ["admissions", "diagnoses", "lab_results", "appointments", "billing", "insurance_claims", "emergency_visits",
       "clinical_notes"]],
    *[(t, "admission_id", "admissions", "admission_id") for t in
      ["diagnoses", "lab_results", "billing", "insurance_claims", "clinical_notes"]],
    *[(t, "hospital_id", "hospitals", "hospital_id") for t in ["admissions", "appointments", "emergency_visits", "billing"]],
]


def foreign_key_checks(frames: dict, keys=FOREIGN_KEYS) -> DataFrame:
    """Orphans per reference: child rows (as stored, non-null) with no parent row, via anti-joins."""
    results = []
    for child, cc, parent, pc in keys:
        if child not in frames or parent not in frames:
            continue
        c = frames[child].select(F.col(cc).alias("k")).where(F.col("k").isNotNull())
        p = frames[parent].select(F.col(pc).alias("k")).where(F.col("k").isNotNull()).distinct()
        orphans = c.join(p, "k", "left_anti").agg(F.count(F.lit(1))).scalar()
        g = c.agg(F.count(F.lit(1)).alias("checked")).select(
            F.lit(child).alias("child_table"), F.lit(cc).alias("child_column"), F.lit(parent).alias("parent_table"),
            "checked", orphans.alias("orphans"))
        results.append(g.select("*", rdiv("orphans", "checked", 2, 100).alias("orphan_pct"),
                                F.when(F.col("orphans") == 0, "PASS").otherwise("FAIL").alias("status")))
    return _union(results)


# (table, time column, max age seconds)
FRESHNESS = [("admissions", "updated_at", 2 * 86400), ("lab_results", "collection_datetime", 2 * 86400),
             ("diagnoses", "diagnosis_date", 2 * 86400), ("emergency_visits", "arrival_datetime", 2 * 86400),
             ("billing", "billing_date", 2 * 86400), ("vitals_feed", "msg_timestamp", 600)]


def freshness_check(frames: dict, as_of=DEFAULT_AS_OF, specs=FRESHNESS) -> DataFrame:
    """Newest time value not after ``as_of`` per table, its age in seconds and PASS/FAIL against the allowed age."""
    end = ts_lit(as_of)
    results = []
    for table, c, max_age in specs:
        if table not in frames:
            continue
        t = F.col(c).cast("timestamp")
        g = frames[table].where(t <= end).agg(F.max(t).alias("newest"))
        age = F.call_function("div", F.unix_micros(end) - F.unix_micros("newest"), F.lit(1_000_000))
        results.append(g.select(F.lit(table).alias("table_name"), "newest", age.alias("age_seconds"),
                                F.when(age.isNotNull() & (age <= max_age), "PASS").otherwise("FAIL").alias("status")))
    return _union(results)


# ---------------------------------------------------------------- jobs

def _frames(spark, root, names):
    t = Tables(spark, root)
    return {n: t.get(n) for n in names}


def _present_frames(spark, root, names):
    """The tables among ``names`` that exist, and the names of those that do not."""
    found, missing = {}, []
    for name in names:
        try:
            found |= _frames(spark, root, [name])
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            missing.append(name)
    return found, missing


def run_dq_not_null_checks(spark: SparkSession, root: str) -> DataFrame:
    return not_null_checks(check_frames(_frames(spark, root, SUITE_TABLES)))


def run_dq_unique_checks(spark: SparkSession, root: str) -> DataFrame:
    return unique_checks(check_frames(_frames(spark, root, SUITE_TABLES[:4])))


def run_dq_value_set_checks(spark: SparkSession, root: str) -> DataFrame:
    return value_set_checks(check_frames(_frames(spark, root, SUITE_TABLES[:4])))


def run_dq_range_checks(spark: SparkSession, root: str) -> DataFrame:
    return range_checks(check_frames(_frames(spark, root, ["patients", "admissions", VITALS])))


def run_dq_date_format_checks(spark: SparkSession, root: str) -> DataFrame:
    return date_format_checks(check_frames(_frames(spark, root, SUITE_TABLES[:4])))


def run_dq_pattern_checks(spark: SparkSession, root: str) -> DataFrame:
    return pattern_checks(check_frames(_frames(spark, root, ["diagnoses"])))


def run_dq_mean_drift_checks(spark: SparkSession, root: str) -> DataFrame:
    return mean_drift_checks(check_frames(_frames(spark, root, ["patients", "admissions", VITALS])))


def run_data_quality_suites(spark: SparkSession, root: str) -> DataFrame:
    return run_suites(_frames(spark, root, SUITE_TABLES))


def run_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    frames, missing = _present_frames(spark, root, SUITE_TABLES)
    results = run_suites(frames).cache()
    summary = quality_summary(results, missing)
    save_quality_report(results, summary, input_dir(spark, "quality_reports", root))
    return summary


def run_failed_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    frames, missing = _present_frames(spark, root, SUITE_TABLES)
    return failed_checks(run_suites(frames), missing)


def run_quality_gate(spark: SparkSession, root: str) -> DataFrame:
    frames, _ = _present_frames(spark, root, SUITE_TABLES)  # the gate fails a table without a summary row
    return quality_gate(quality_summary(run_suites(frames)))


def run_foreign_key_checks(spark: SparkSession, root: str) -> DataFrame:
    names = {n for k in FOREIGN_KEYS for n in (k[0], k[2])}
    return foreign_key_checks(_frames(spark, root, sorted(names)))


def run_freshness_check(spark: SparkSession, root: str) -> DataFrame:
    return freshness_check(_frames(spark, root, [s[0] for s in FRESHNESS]))


DQ_UNIQUE_CHECKS_SQL = """
WITH u AS (
  SELECT 'patients' AS table_name, 'patient_id' AS c, COUNT(*) AS n, COUNT(DISTINCT patient_id) AS d FROM patients
  UNION ALL SELECT 'admissions', 'admission_id', COUNT(*), COUNT(DISTINCT admission_id) FROM admissions
  UNION ALL SELECT 'lab_results', 'result_id', COUNT(*), COUNT(DISTINCT result_id) FROM lab_results
  UNION ALL SELECT 'diagnoses', 'diagnosis_id', COUNT(*), COUNT(DISTINCT diagnosis_id) FROM diagnoses)
SELECT table_name, 'unique__' || c AS check_name, c AS column_name, CASE WHEN n = d THEN 'PASS' ELSE 'FAIL' END AS status,
       CAST(CASE WHEN n = d THEN d ELSE n - d END AS DOUBLE) AS value, CAST(NULL AS DOUBLE) AS threshold
FROM u
"""

DQ_PATTERN_CHECKS_SQL = """
WITH g AS (SELECT COUNT(*) AS n,
                  COUNT(*) FILTER (WHERE NOT COALESCE(regexp_full_match(icd10_code, '[A-Z]\\d{2}(\\.\\d{1,4})?'), false)) AS b
           FROM diagnoses)
SELECT 'diagnoses' AS table_name, 'pattern_icd10_format__icd10_code' AS check_name, 'icd10_code' AS column_name,
       CASE WHEN (b * 200000 + n) // (2 * n) <= 1000 THEN 'PASS' ELSE 'FAIL' END AS status,
       CAST((b * 200000 + n) // (2 * n) AS DOUBLE) / 1000 AS value, 0.01 AS threshold
FROM g
"""


DQ_VALUE_SET_CHECKS_SQL = """
WITH v AS (
  SELECT 'patients' AS t, 'gender' AS c, gender AS x, gender NOT IN ('M','F','O') AS bad FROM patients
  UNION ALL SELECT 'patients', 'blood_group', blood_group, blood_group NOT IN ('A+','A-','B+','B-','AB+','AB-','O+','O-') FROM patients
  UNION ALL SELECT 'admissions', 'admission_type', admission_type,
                   admission_type NOT IN ('Emergency','Elective','Urgent','Maternity','Transfer') FROM admissions
  UNION ALL SELECT 'lab_results', 'abnormal_flag', abnormal_flag, abnormal_flag NOT IN ('Normal','H','L','HH','LL','A') FROM lab_results
  UNION ALL SELECT 'lab_results', 'result_status', result_status,
                   result_status NOT IN ('Final','Preliminary','Corrected','Cancelled') FROM lab_results
  UNION ALL SELECT 'diagnoses', 'severity', severity, severity NOT IN ('Mild','Moderate','Severe','Critical') FROM diagnoses
  UNION ALL SELECT 'diagnoses', 'diagnosis_type', diagnosis_type,
                   diagnosis_type NOT IN ('Primary','Secondary','Comorbidity','Complication') FROM diagnoses),
g AS (SELECT t, c, COUNT(*) AS n, COUNT(*) FILTER (WHERE x IS NOT NULL AND bad) AS b FROM v GROUP BY t, c),
o AS (SELECT t, c, x, COUNT(*) AS k FROM v WHERE x IS NOT NULL AND bad GROUP BY t, c, x),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY t, c ORDER BY k DESC, x) AS rk FROM o),
m AS (SELECT t, c, MAP(list(x ORDER BY rk), list(CAST(k AS BIGINT) ORDER BY rk)) AS mp FROM r WHERE rk <= 5 GROUP BY t, c),
s AS (SELECT g.*, CAST((b * 200000 + n) // (2 * n) AS DOUBLE) / 1000 AS value FROM g)
SELECT s.t AS table_name, 'value_set__' || s.c AS check_name, s.c AS column_name,
       CASE WHEN value <= 1 THEN 'PASS' ELSE 'FAIL' END AS status, value, 0.01 AS threshold,
       CASE WHEN value <= 1 OR m.mp IS NULL THEN MAP([]::VARCHAR[], []::BIGINT[]) ELSE m.mp END AS top_offenders
FROM s LEFT JOIN m ON s.t = m.t AND s.c = m.c
"""


DQ_DATE_FORMAT_CHECKS_SQL = """
WITH v AS (
  SELECT 'patients' AS t, 'dob' AS c,
         COALESCE(regexp_full_match(dob, '\\d{4}-\\d{2}-\\d{2}([T ]\\d{2}:\\d{2}(:\\d{2}(\\.\\d+)?)?(Z|[+-]\\d{2}:?\\d{2})?)?')
                  AND TRY_CAST(substr(dob, 1, 10) AS DATE) IS NOT NULL, false) AS ok FROM patients
  UNION ALL SELECT 'patients', 'registration_date',
         COALESCE(regexp_full_match(registration_date,
                  '\\d{4}-\\d{2}-\\d{2}([T ]\\d{2}:\\d{2}(:\\d{2}(\\.\\d+)?)?(Z|[+-]\\d{2}:?\\d{2})?)?')
                  AND TRY_CAST(substr(registration_date, 1, 10) AS DATE) IS NOT NULL, false) FROM patients
  UNION ALL SELECT 'admissions', 'admit_date', admit_date IS NOT NULL FROM admissions
  UNION ALL SELECT 'lab_results', 'collection_datetime', collection_datetime IS NOT NULL FROM lab_results
  UNION ALL SELECT 'diagnoses', 'diagnosis_date', diagnosis_date IS NOT NULL FROM diagnoses),
g AS (SELECT t, c, COUNT(*) AS n, COUNT(*) FILTER (WHERE NOT ok) AS f FROM v GROUP BY t, c)
SELECT t AS table_name, 'date_format__' || c AS check_name, c AS column_name,
       CASE WHEN f * 100 < n THEN 'PASS' ELSE 'FAIL' END AS status,
       CASE WHEN f * 100 < n THEN CAST(((n - f) * 20000 + n) // (2 * n) AS DOUBLE) / 100
            ELSE CAST((f * 20000 + n) // (2 * n) AS DOUBLE) / 100 END AS value
FROM g
"""
