"""Text builders for the DuckDB reference SQL kept beside the operators (used by the tests)."""


def sql_rdiv(num: str, den: str, places: int, scale: int = 1) -> str:
    """DuckDB text for ``num / den * scale`` rounded half away from zero, exactly, as DOUBLE."""
    m = 2 * scale * 10 ** places
    n = f"CAST(ROUND(({num}) * 10000) AS HUGEINT)"
    d = f"CAST(ROUND(({den}) * 10000) AS HUGEINT)"
    return (
        f"(CASE WHEN ({den}) IS NULL OR ({den}) = 0 THEN NULL ELSE "
        f"CAST(SIGN({n}) * SIGN({d}) * ((ABS({n}) * {m} + ABS({d})) // (2 * ABS({d}))) AS DOUBLE) / {10 ** places} END)"
    )


def sql_pct(num: str, den: str, places: int = 2) -> str:
    return sql_rdiv(num, den, places, 100)


def sql_fold(col: str = "discharge_status") -> str:
    return (
        f"CASE WHEN {col} IN ('Expired','Dead','Deceased') THEN 'Expired' "
        f"WHEN {col} IN ('AMA','Against Medical Advice') THEN 'AMA' ELSE {col} END"
    )


def sql_elapsed_days(start: str, end: str) -> str:
    return f"CAST(FLOOR((epoch_us({end}) - epoch_us({start})) / 86400000000.0) AS INTEGER)"


SQL_LATEST_PATIENT = """
SELECT * FROM (
  SELECT p.*, ROW_NUMBER() OVER (PARTITION BY patient_id ORDER BY updated_at DESC NULLS LAST) AS rn_
  FROM patients p WHERE patient_id IS NOT NULL
) WHERE rn_ = 1
"""

SQL_GENDER = (
    "CASE WHEN gender IN ('M','Male','MALE','m') THEN 'M' WHEN gender IN ('F','Female','FEMALE','f') THEN 'F' ELSE 'O' END"
)

SQL_DOB = "CASE WHEN regexp_full_match(dob, '\\d{4}-\\d{2}-\\d{2}') THEN TRY_CAST(dob AS DATE) END"


def sql_completed_years(dob: str, as_of: str) -> str:
    a = f"DATE '{as_of}'"
    return (
        f"(year({a}) - year({dob}) - CASE WHEN month({a}) < month({dob}) OR "
        f"(month({a}) = month({dob}) AND day({a}) < day({dob})) THEN 1 ELSE 0 END)"
    )
