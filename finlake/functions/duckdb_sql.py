"""Text snippets shared by the reference SQL statements (DuckDB dialect).

The reference statements state in plain SQL what a job returns; tests run them in DuckDB
over the same input tables and compare.  NaN is tested on the value's text form: DuckDB's
``isnan`` and ``= 'NaN'`` each miss one of the NaN bit patterns found in stored files.  These helpers spell the strict date parsing that
the Spark expressions in :mod:`finlake.functions.dates` implement.
"""


def iso_date(x: str) -> str:
    """``yyyy-MM-dd`` text -> DATE, null unless exactly that shape and a real day."""
    return (f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN try_strptime({x}, '%Y-%m-%d')::DATE END)")


def key_date(x: str) -> str:
    """``yyyyMMdd`` text -> DATE, null unless eight digits forming a real day."""
    return f"(CASE WHEN regexp_full_match({x}, '[0-9]{{8}}') THEN try_strptime({x}, '%Y%m%d')::DATE END)"


def pad10(x: str) -> str:
    """Number or text -> 10-character zero-padded text, null when longer than 10."""
    return f"(CASE WHEN length(({x})::VARCHAR) <= 10 THEN lpad(({x})::VARCHAR, 10, '0') END)"


def valid_price(x: str = "adjClose") -> str:
    return f"({x} IS NOT NULL AND NOT (lower(({x})::VARCHAR) LIKE '%nan%'))"


def day_prices(how: str = "avg", extra_where: str = "TRUE") -> str:
    """One row per ticker and valid day: ``ticker, d, price`` (mean or max of valid rows)."""
    return (f"(SELECT ticker, d, {how}(adjClose) AS price FROM "
            f"(SELECT ticker, adjClose, {key_date('yearMonthDay')} AS d FROM daily_prices) "
            f"WHERE d IS NOT NULL AND {valid_price()} GROUP BY ticker, d HAVING {extra_where})")
