"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

import math
import os

import duckdb

TABLES = [
    "hospitals", "patients", "admissions", "diagnoses", "lab_results", "appointments", "billing",
    "insurance_claims", "emergency_visits", "bed_utilization", "clinical_notes", "vitals_feed", "imaging_records",
]


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "as_tuple"):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_spark(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_duck(con, sql):
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same(df, root, sql, ordered=False):
    con = duck(root)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    expected = [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    got = [tuple(_norm(v) for v in r.asDict(recursive=True).values()) for r in df.collect()]
    assert names == df.columns, (names, df.columns)
    if not ordered:
        expected = sorted(expected, key=_key)
        got = sorted(got, key=_key)
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        assert g == e, (g, e)
    return len(got)
