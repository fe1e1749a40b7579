"""Joins of stored facts, prices and filings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finlake.functions.dates import date_key_to_date, iso_to_date
from finlake.functions.ids import pad_cik
from finlake.operators.common import asof_lookup, day_prices
from finlake.operators.facts import LATEST_FACT_VALUES_SQL
from finlake.schemas import STORED_FACT_COLUMNS
from finlake.functions.duckdb_sql import day_prices as sql_day_prices, iso_date, key_date, pad10


def facts_with_prices(facts: DataFrame, prices: DataFrame) -> DataFrame:
    """Every fact with the stored close of its ticker on the fact's date key.

    Inner equi-join on ``(ticker, yearMonthDay)``: facts without a price that day give
    nothing, repeats multiply, NaN and null closes are kept.
    """
    p = prices.select("ticker", "yearMonthDay", "adjClose")
    return facts.select(*STORED_FACT_COLUMNS).join(p, ["ticker", "yearMonthDay"], "inner") \
        .select(*STORED_FACT_COLUMNS, "adjClose")


FILING_DETAIL_COLUMNS = ["filingDate", "reportDate", "acceptanceDateTime", "primaryDocument", "fileURL"]


def facts_with_filings(facts: DataFrame, filings: DataFrame) -> DataFrame:
    """Every fact with the stored filing that reported it, on ``(ticker, accessionNumber)``."""
    f = filings.select("ticker", "accessionNumber", *FILING_DETAIL_COLUMNS)
    return facts.select(*STORED_FACT_COLUMNS).join(f, ["ticker", "accessionNumber"], "inner") \
        .select(*STORED_FACT_COLUMNS, *FILING_DETAIL_COLUMNS)


def facts_prices_filings(facts: DataFrame, prices: DataFrame, filings: DataFrame,
                         ticker: str | None = None) -> DataFrame:
    """Each fact joined to that day's price and to its filing, optionally for one ticker.

    Nothing is deduplicated.  The ticker filter is applied to all three inputs, so it
    reaches each scan (and prunes ticker partitions of partitioned tables).

    Columns: ticker, fintype, val, adjclose, fileURL, yearMonthDay.
    """
    f = facts.select("ticker", "finType", "val", "accessionNumber", "yearMonthDay")
    p = prices.select("ticker", "yearMonthDay", "adjClose")
    g = filings.select("ticker", "accessionNumber", "fileURL")
    if ticker is not None:
        f, p, g = (d.where(F.col("ticker") == F.lit(ticker)) for d in (f, p, g))
    j = f.join(p, ["ticker", "yearMonthDay"]).join(g, ["ticker", "accessionNumber"])
    return j.select("ticker", F.col("finType").alias("fintype"), "val", F.col("adjClose").alias("adjclose"),
                    "fileURL", "yearMonthDay")


def preview(joined: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows of a result, in no defined order."""
    return joined.limit(n)


def fact_price_asof(facts: DataFrame, prices: DataFrame) -> DataFrame:
    """Each fact with its ticker's last stored close on or before the fact's date key.

    A day's candidate close is the largest valid close stored that day.  ``days_stale``
    counts calendar days from the price day to the fact's day.  The as-of search runs on
    distinct ``(ticker, day)`` keys; facts (which may crowd on one ticker) are then
    equi-joined to the small lookup on ``(ticker, day)``.
    """
    f = facts.select("ticker", "finType", "accessionNumber", "start", "end", "val", "yearMonthDay") \
        .withColumn("day", date_key_to_date("yearMonthDay"))
    series = day_prices(prices, how="max").select("ticker", "day", F.col("price").alias("adjClose"))
    look = asof_lookup(f.where(F.col("day").isNotNull()), series, ["adjClose"])
    j = f.join(look, ["ticker", "day"], "left")
    return j.select(
        "ticker", "finType", "accessionNumber", "start", "end", "val", "yearMonthDay",
        F.date_format("src_day", "yyyyMMdd").alias("price_day"),
        F.col("adjClose"),
        F.datediff("day", "src_day").alias("days_stale"),
    )


def lookup_cik(requests: DataFrame, directory: DataFrame) -> DataFrame:
    """Each request's ticker resolved, exactly as typed, to the smallest directory id.

    Columns: request_id, ticker, cik_str, cik10D (nulls for unknown tickers).
    """
    ids = directory.groupBy("ticker").agg(F.min("cik_str").alias("cik_str"))
    j = requests.select("request_id", "ticker").join(ids, "ticker", "left")
    return j.select("request_id", "ticker", "cik_str", pad_cik("cik_str").alias("cik10D"))


def filing_spans(filings: DataFrame) -> DataFrame:
    """Per ticker, the first and last valid filing date key as DATEs: ``ticker, lo, hi``."""
    d = filings.select("ticker", date_key_to_date("yearMonthDay").alias("d"))
    return d.groupBy("ticker").agg(F.min("d").alias("lo"), F.max("d").alias("hi")) \
        .where(F.col("lo").isNotNull())


def prices_in_filing_range(prices: DataFrame, filings: DataFrame) -> DataFrame:
    """Stored prices inside their ticker's span of valid filing date keys, both ends kept.

    The span table has one row per ticker; the join is an equi-join on ticker with a
    range condition, so no price row meets more than one span row.
    """
    spans = filing_spans(filings)
    p = prices.withColumn("_d", date_key_to_date("yearMonthDay"))
    j = p.join(spans, "ticker").where((F.col("_d") >= F.col("lo")) & (F.col("_d") <= F.col("hi")))
    return j.select("adjClose", "ticker", "yearMonthDay")


def market_value_at_period_end(latest_values: DataFrame, prices: DataFrame,
                               concept: str = "SharesOutstanding") -> DataFrame:
    """Reported shares outstanding times the last stored close on or before the period end.

    ``latest_values`` is the output of ``latest_fact_values``; shares are its values of
    ``concept`` with a null start (instants) and a valid ISO end.
    """
    shares = (latest_values.where((F.col("finType") == F.lit(concept)) & F.col("start").isNull())
              .select("ticker", "end", F.col("val").alias("shares"), iso_to_date("end").alias("day"))
              .where(F.col("day").isNotNull()))
    series = day_prices(prices, how="max").select("ticker", "day", "price")
    look = asof_lookup(shares, series, ["price"])
    j = shares.join(look, ["ticker", "day"], "left")
    return j.select("ticker", "end", "shares", F.date_format("src_day", "yyyyMMdd").alias("price_day"),
                    "price", (F.col("shares") * F.col("price")).alias("market_value"))

# --- reference SQL (DuckDB), one statement per job, over the input tables ----------------

FACTS_PRICES_FILINGS_SQL = """
SELECT f.ticker, f.finType AS fintype, f.val, p.adjClose AS adjclose, g.fileURL, f.yearMonthDay
FROM reported_facts f
JOIN daily_prices p ON f.ticker = p.ticker AND f.yearMonthDay = p.yearMonthDay
JOIN filing_index g ON f.ticker = g.ticker AND f.accessionNumber = g.accessionNumber
"""

FACTS_WITH_PRICES_SQL = """
SELECT f.*, p.adjClose
FROM reported_facts f JOIN daily_prices p ON f.ticker = p.ticker AND f.yearMonthDay = p.yearMonthDay
"""

FACTS_WITH_FILINGS_SQL = """
SELECT f.*, g.filingDate, g.reportDate, g.acceptanceDateTime, g.primaryDocument, g.fileURL
FROM reported_facts f JOIN filing_index g ON f.ticker = g.ticker AND f.accessionNumber = g.accessionNumber
"""

LOOKUP_CIK_SQL = f"""
SELECT r.request_id, r.ticker, d.cik_str, {pad10('d.cik_str')} AS cik10D
FROM load_requests r
LEFT JOIN (SELECT ticker, min(cik_str) AS cik_str FROM company_directory GROUP BY ticker) d ON r.ticker = d.ticker
"""

PRICES_IN_FILING_RANGE_SQL = f"""
WITH s AS (
  SELECT ticker, min(d) AS lo, max(d) AS hi
  FROM (SELECT ticker, {key_date('yearMonthDay')} AS d FROM filing_index) GROUP BY ticker)
SELECT p.adjClose, p.ticker, p.yearMonthDay
FROM daily_prices p JOIN s ON p.ticker = s.ticker
WHERE {key_date('p.yearMonthDay')} BETWEEN s.lo AND s.hi
"""

FACT_PRICE_ASOF_SQL = f"""
WITH f AS (SELECT *, {key_date('yearMonthDay')} AS fd FROM reported_facts),
c AS {sql_day_prices('max')}
SELECT f.ticker, f.finType, f.accessionNumber, f.start, f."end", f.val, f.yearMonthDay,
       strftime(c.d, '%Y%m%d') AS price_day, c.price AS adjClose, datediff('day', c.d, f.fd)::INT AS days_stale
FROM f ASOF LEFT JOIN c ON f.ticker = c.ticker AND f.fd >= c.d
"""

MARKET_VALUE_AT_PERIOD_END_SQL = f"""
WITH lv AS ({LATEST_FACT_VALUES_SQL}),
s AS (SELECT ticker, "end", val AS shares, {iso_date('"end"')} AS d FROM lv
      WHERE finType = 'SharesOutstanding' AND start IS NULL AND {iso_date('"end"')} IS NOT NULL),
c AS {sql_day_prices('max')}
SELECT s.ticker, s."end", s.shares, strftime(c.d, '%Y%m%d') AS price_day, c.price, s.shares * c.price AS market_value
FROM s ASOF LEFT JOIN c ON s.ticker = c.ticker AND s.d >= c.d
"""
