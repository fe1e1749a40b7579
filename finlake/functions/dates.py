"""Date expressions.

Stored tables keep dates as text: ISO ``yyyy-MM-dd`` and the compact ``yyyyMMdd`` date
key.  Parsing is strict (exact shape and a real calendar day) and never raises under
ANSI mode: malformed text becomes null.  Epoch conversions use UTC whatever the session
time zone is, by going through day numbers instead of timestamps.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_to_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text -> DATE; null unless it is exactly that shape and a real day."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def date_key_to_date(c: Column | str) -> Column:
    """``yyyyMMdd`` text -> DATE; null unless it is eight digits forming a real day."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))


def date_key(first: Column | str, fallback: Column | str | None = None) -> Column:
    """``yyyyMMdd`` key of an ISO date, else of a fallback ISO date, else null."""
    d = iso_to_date(first)
    if fallback is not None:
        d = F.coalesce(d, iso_to_date(fallback))
    return F.date_format(d, "yyyyMMdd")


def format_date_key(c: Column | str) -> Column:
    """``yyyyMMdd`` -> ``yyyy-MM-dd`` by slicing, without validation (null stays null)."""
    c = _col(c)
    return F.concat(F.substring(c, 1, 4), F.lit("-"), F.substring(c, 5, 2), F.lit("-"), F.substring(c, 7, 2))


def register_format_date_key(spark: SparkSession, name: str = "format_date_key") -> str:
    """Register :func:`format_date_key` as a SQL function (a native SQL body, no Python UDF)."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(k STRING) RETURNS STRING "
        "RETURN concat(substring(k, 1, 4), '-', substring(k, 5, 2), '-', substring(k, 7, 2))"
    )
    return name


def period_days(start: Column | str, end: Column | str) -> Column:
    """Days from ``start`` to ``end`` (ISO text), without adding one; null if either is invalid."""
    return F.datediff(iso_to_date(end), iso_to_date(start))


def month_window(start: Column | str, end: Column | str) -> Column:
    """Whole 30-day blocks in a period, never negative; 0 when a date is missing or invalid.

    29 days -> 0, 30 -> 1, 89 -> 2, 90 -> 3, 364 -> 12.
    """
    d = period_days(start, end)
    return F.coalesce(F.floor(F.greatest(d, F.lit(0)) / 30).cast("int"), F.lit(0))


def epoch_to_date(seconds: Column | str) -> Column:
    """Epoch seconds -> UTC calendar DATE, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(_col(seconds) / SECONDS_PER_DAY).cast("int"))


def date_to_epoch(d: Column | str) -> Column:
    """DATE -> epoch second of its UTC midnight."""
    return F.unix_date(_col(d)).cast("long") * SECONDS_PER_DAY


def quarter_label(d: Column | str) -> Column:
    """DATE -> ``yyyy-Qn``."""
    d = _col(d)
    return F.concat(F.year(d).cast("string"), F.lit("-Q"), F.quarter(d).cast("string"))


def month_label(d: Column | str) -> Column:
    """DATE -> ``yyyy-MM``."""
    return F.date_format(_col(d), "yyyy-MM")


def quarter_period_label(d: Column | str) -> Column:
    """DATE -> ``Q1-2021`` (quarter, then year)."""
    d = _col(d)
    return F.concat(F.lit("Q"), F.quarter(d).cast("string"), F.lit("-"), F.year(d).cast("string"))


def month_period_label(d: Column | str) -> Column:
    """DATE -> ``Month3-2021`` (month number not padded, then year)."""
    d = _col(d)
    return F.concat(F.lit("Month"), F.month(d).cast("string"), F.lit("-"), F.year(d).cast("string"))


def lookback_range(as_of: Column | str, years: int = 24) -> tuple[Column, Column]:
    """``(end, start)`` epoch seconds: ``as_of`` and ``years`` x 366 days before it."""
    end = F.unix_seconds(_col(as_of))
    return end, end - years * 366 * SECONDS_PER_DAY
