"""Column expressions shared by the operators: exact rounding, rates, stays, ages, statuses."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DEFAULT_AS_OF = "2024-12-31"

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_MINUTE = 60_000_000


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value)[:10])


def as_ts(value) -> _dt.datetime:
    if isinstance(value, _dt.datetime):
        return value
    if isinstance(value, _dt.date):
        return _dt.datetime(value.year, value.month, value.day)
    text = str(value)
    return _dt.datetime.fromisoformat(text) if len(text) > 10 else _dt.datetime.fromisoformat(text + "T00:00:00")


def ts_lit(value) -> Column:
    return F.lit(as_ts(value)).cast("timestamp")


def date_lit(value) -> Column:
    return F.lit(as_date(value))


def minus_months(value, months: int) -> _dt.datetime:
    """Calendar subtraction of whole months, clamping the day (as SQL interval arithmetic does)."""
    d = as_ts(value)
    y, m = divmod(d.year * 12 + (d.month - 1) - months, 12)
    m += 1
    last = [31, 29 if (y % 4 == 0 and (y % 100 != 0 or y % 400 == 0)) else 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31][m - 1]
    return d.replace(year=y, month=m, day=min(d.day, last))


# ---------------------------------------------------------------- exact rounding

def rdiv(num, den, places: int, scale: int = 1) -> Column:
    """``num / den * scale`` rounded half away from zero to ``places``, exactly, as a double.

    Works on integer or decimal inputs with integer arithmetic only:
    ``(|n| * 2 * scale * 10^p + |d|) div (2 |d|)``, so no binary-float error can
    move a value across a rounding boundary. Null when ``den`` is 0 or null.
    """
    n, d = col_(num), col_(den)
    m = 2 * scale * 10 ** places
    an = F.abs(n).cast("decimal(38,4)")
    ad = F.abs(d).cast("decimal(38,4)")
    q = F.call_function("div", an * F.lit(m) + ad, ad * F.lit(2))
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return F.when(d.isNull() | (d == 0), F.lit(None).cast("double")).otherwise(signed.cast("double") / F.lit(10 ** places))


def pct(num, den, places: int | None = 2) -> Column:
    """Percentage ``num / den * 100``; rounded exactly when ``places`` is given, else a plain double."""
    if places is None:
        return F.try_divide(col_(num).cast("double") * 100.0, col_(den).cast("double"))
    return rdiv(num, den, places, 100)


def round_half_away(c, places: int) -> Column:
    """Round a decimal or integer value half away from zero (decimal rounding is exact)."""
    c = col_(c)
    return F.round(c, places).cast("double")


def flag01(c) -> Column:
    """Boolean as 0/1 with null kept."""
    return F.when(col_(c).isNull(), F.lit(None)).when(col_(c), F.lit(1)).otherwise(F.lit(0))


def count_true(c) -> Column:
    return F.count_if(F.coalesce(col_(c), F.lit(False)))


def n_nonnull(c) -> Column:
    return F.count(col_(c))


# ---------------------------------------------------------------- time

def elapsed_micros(start, end) -> Column:
    return F.unix_micros(col_(end)) - F.unix_micros(col_(start))


def elapsed_days(start, end) -> Column:
    """Whole elapsed days (floor of elapsed time / 24 h); null when either end is null."""
    return F.floor(elapsed_micros(start, end) / F.lit(MICROS_PER_DAY)).cast("int")


def elapsed_hours(start, end) -> Column:
    return elapsed_micros(start, end) / F.lit(float(MICROS_PER_HOUR))


def elapsed_minutes_trunc(start, end) -> Column:
    """Whole minutes, truncated toward zero."""
    return F.call_function("div", elapsed_micros(start, end), F.lit(MICROS_PER_MINUTE))


def completed_years(birth, as_of) -> Column:
    """Completed years of age at ``as_of`` (a birthday on 29 February counts from 1 March)."""
    b = col_(birth)
    a = date_lit(as_of)
    years = F.year(a) - F.year(b)
    before = (F.month(a) < F.month(b)) | ((F.month(a) == F.month(b)) & (F.dayofmonth(a) < F.dayofmonth(b)))
    return (years - F.when(before, 1).otherwise(0)).cast("int")


def fractional_years(birth, as_of) -> Column:
    """Days from ``birth`` to ``as_of`` / 365.25."""
    return F.datediff(date_lit(as_of), col_(birth)) / F.lit(365.25)


def month_start(c) -> Column:
    return F.trunc(col_(c), "month")


def week_start(c) -> Column:
    """Monday of the ISO week."""
    return F.to_date(F.date_trunc("week", col_(c)))


def dow_sunday0(c) -> Column:
    return (F.dayofweek(col_(c)) - 1).cast("int")


def weekday_monday0(c) -> Column:
    return F.weekday(col_(c)).cast("int")


def parse_iso_date(c) -> Column:
    """A date when the text is exactly a valid ``yyyy-MM-dd`` date, else null."""
    c = col_(c)
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


# ---------------------------------------------------------------- statuses and patients

def fold_status(c) -> Column:
    """Legacy discharge statuses: Dead/Deceased are Expired, Against Medical Advice is AMA."""
    c = col_(c)
    return F.when(c.isin("Expired", "Dead", "Deceased"), F.lit("Expired")).when(
        c.isin("AMA", "Against Medical Advice"), F.lit("AMA")
    ).otherwise(c)


def is_discharged(status) -> Column:
    """Status present and not 'Still Admitted' (after folding)."""
    s = col_(status)
    return s.isNotNull() & (s != "Still Admitted")


def is_live_discharge(status) -> Column:
    s = col_(status)
    return s.isNotNull() & ~s.isin("Still Admitted", "Expired")


def clean_gender(c) -> Column:
    c = col_(c)
    return F.when(c.isin("M", "Male", "MALE", "m"), F.lit("M")).when(
        c.isin("F", "Female", "FEMALE", "f"), F.lit("F")
    ).otherwise(F.lit("O"))


def clean_state(c) -> Column:
    """Trimmed, first letter upper and the rest lower ('ca ' gives 'Ca')."""
    t = F.trim(col_(c))
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))


def latest_patients(patients: DataFrame, *cols: str) -> DataFrame:
    """One row per patient: the version with the greatest ``updated_at``.

    Planned as a single hash aggregate (``max_by`` over a struct), so a patient
    with many versions never gathers them in one buffer beyond one candidate.
    """
    cols = [c for c in cols if c not in ("patient_id",)]
    packed = F.struct(*[F.col(c) for c in cols]) if cols else F.lit(None)
    agg = (
        patients.where(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(F.max_by(packed, F.struct(F.col("updated_at").isNotNull(), F.col("updated_at"))).alias("_p"))
    )
    return agg.select("patient_id", *[F.col("_p")[c].alias(c) for c in cols])


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows in ``order`` (planned as TakeOrderedAndProject)."""
    return df.orderBy(*order).limit(k)


def share_of_total(c, partition=None) -> Column:
    w = Window.partitionBy(*partition) if partition else Window.partitionBy()
    return F.sum(col_(c)).over(w)
