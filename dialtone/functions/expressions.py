"""Column expressions used across the reports and checks.

Time ranges are always written as comparisons on the bare column, so Parquet
filter pushdown and row-group skipping apply; ``year(ts) = y`` would not be
pushed down.
"""

from __future__ import annotations

import datetime as dt
import unicodedata

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DateLike = str | dt.date | dt.datetime

# The text-folding UDF below is shipped to Python workers by value, so
# executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def ts_lit(value: DateLike) -> Column:
    """A ``timestamp_ntz`` literal; a bare date means its midnight."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S")
    elif isinstance(value, dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = value if len(value) > 10 else f"{value} 00:00:00"
    return F.expr(f"TIMESTAMP_NTZ '{text}'")


def date_lit(value: DateLike) -> Column:
    if isinstance(value, dt.datetime):
        value = value.date()
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.expr(f"DATE '{value}'")


def between_ts(col: Column | str, start: DateLike, end: DateLike) -> Column:
    """start <= col < end, both bounds as midnight timestamps unless given a time."""
    c = F.col(col) if isinstance(col, str) else col
    return (c >= ts_lit(start)) & (c < ts_lit(end))


def in_year(col: Column | str, year: int) -> Column:
    """The timestamp falls in the calendar year (half-open range, pushable)."""
    return between_ts(col, dt.date(year, 1, 1), dt.date(year + 1, 1, 1))


def seconds_of_day(col: Column | str) -> Column:
    """Seconds since midnight of a timestamp (its time of day)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c).cast("int")


def time_of_day_seconds(text: str) -> int:
    """'HH:MM[:SS]' as seconds since midnight."""
    parts = [int(p) for p in text.split(":")]
    while len(parts) < 3:
        parts.append(0)
    h, m, s = parts
    return h * 3600 + m * 60 + s


def period_start(start_date: Column | str) -> Column:
    c = F.col(start_date) if isinstance(start_date, str) else start_date
    return c.cast("timestamp_ntz")


def period_end(end_date: Column | str) -> Column:
    """Exclusive end of a contract period: midnight after its end day."""
    c = F.col(end_date) if isinstance(end_date, str) else end_date
    return F.date_add(c, 1).cast("timestamp_ntz")


def period_violation(ts: Column | str, start_date: Column | str,
                     end_date: Column | str) -> Column:
    """'before_start', 'after_end' or NULL for a time against a contract period.

    The period runs from the start day's midnight (inclusive) to the midnight
    after the end day (exclusive), so the whole end day counts.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    return (F.when(t < period_start(start_date), F.lit("before_start"))
             .when(t >= period_end(end_date), F.lit("after_end")))


def within_period(ts: Column | str, start_date: Column | str, end_date: Column | str) -> Column:
    t = F.col(ts) if isinstance(ts, str) else ts
    return (t >= period_start(start_date)) & (t < period_end(end_date))


def _dec(c: Column) -> Column:
    return c.cast("decimal(38,0)")


def rounded_ratio(n: Column, d: Column, places: int) -> Column:
    """n / d computed exactly and rounded half away from zero, as a double.

    Integer arithmetic on decimal(38,0) avoids the double rounding of a
    floating or limited-scale quotient: q = (2|n|·10^p + |d|) div (2|d|).
    NULL when d is 0 or NULL.
    """
    scale = 10 ** places
    nn, dd = _dec(n), _dec(d)
    num = F.abs(nn) * F.lit(2 * scale) + F.abs(dd)
    den = F.abs(dd) * F.lit(2)
    q = F.call_function("div", num, den)
    signed = F.when((nn < 0) != (dd < 0), -q).otherwise(q)
    return F.when(dd.isNull() | (dd == 0), F.lit(None).cast("double")).otherwise(
        signed.cast("double") / F.lit(float(scale)))


def percentage_change(current: Column, base: Column) -> Column:
    """Change from base to current in percent, two decimals, never NULL.

    100 when only base is 0, -100 when only current is 0, 0 when both are,
    otherwise 100·(current − base)/base rounded half away from zero.
    Callers pass totals already coalesced to 0.
    """
    return (F.when((base == 0) & (current == 0), F.lit(0.0))
             .when(base == 0, F.lit(100.0))
             .when(current == 0, F.lit(-100.0))
             .otherwise(rounded_ratio((current - base) * F.lit(100), base, 2)))


def _fold(text: str | None) -> str | None:
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch)).lower()


@F.pandas_udf(T.StringType())
def fold_text(s: pd.Series) -> pd.Series:
    """Text with accents (combining marks after canonical decomposition) removed
    and letters lower-cased, for comparisons that ignore case and accents.
    White space is kept."""
    return s.map(_fold, na_action="ignore")


def fold_literal(text: str) -> str:
    """The same folding for a Python string, used on parameters."""
    return _fold(text) or ""


def starts_with_folded(col: Column | str, prefix: str) -> Column:
    """The text begins with prefix, ignoring case and accents; spaces count."""
    c = F.col(col) if isinstance(col, str) else col
    return fold_text(c).startswith(F.lit(fold_literal(prefix)))


def month_grid(df: DataFrame, *keys: str, months: int = 12) -> DataFrame:
    """Each key row of df repeated once per month 1..months, as column 'month'.

    A generator rather than a join, so no pairing of two relations is needed.
    """
    return df.select(*keys, F.explode(F.sequence(F.lit(1), F.lit(months))).alias("month"))


def sum_or_zero(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(0).cast("long"))
