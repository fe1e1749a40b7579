"""Request planning: what to fetch for each ticker."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finlake.functions.dates import date_to_epoch, lookback_range
from finlake.functions.ids import pad_cik
from finlake.operators.joins import filing_spans

# Request addresses of the three feeds: facts and submissions by padded company id
# (CIK<id>.json), the chart by ticker with ?period1=&period2=&interval= parameters.
FACTS_URL_PREFIX = "https://data.sec.gov/api/xbrl/companyfacts/CIK"
SUBMISSIONS_URL_PREFIX = "https://data.sec.gov/submissions/CIK"
CHART_URL_PREFIX = "https://query2.finance.yahoo.com/v8/finance/chart/"
# Years of history requested when a ticker has no stored filings, of 366 days each.
DEFAULT_LOOKBACK_YEARS = 24


def request_plan(directory: DataFrame, filings: DataFrame, as_of: str | None = None,
                 interval: str = "1d") -> DataFrame:
    """Per distinct directory ticker: facts, submissions and price-chart addresses.

    Chart bounds cover the ticker's stored filing span, both days included (``period2``
    is midnight UTC after the last day).  Without filings, ``period2`` is ``as_of``
    (a timestamp text, default: now) and ``period1`` reaches back 24 x 366 days.

    Columns: ticker, cik10D, facts_url, submissions_url, period1, period2, chart_url.
    """
    ids = directory.groupBy("ticker").agg(F.min("cik_str").alias("cik_str")).where(F.col("ticker").isNotNull())
    spans = filing_spans(filings)
    now = F.current_timestamp() if as_of is None else F.to_timestamp(F.lit(as_of))
    default_end, default_start = lookback_range(now, DEFAULT_LOOKBACK_YEARS)
    j = ids.join(spans, "ticker", "left")
    period2 = F.coalesce(date_to_epoch(F.date_add("hi", 1)), default_end)
    period1 = F.coalesce(date_to_epoch("lo"), default_start)
    j = j.select("ticker", pad_cik("cik_str").alias("cik10D"), period1.alias("period1"), period2.alias("period2"))
    cik = F.col("cik10D")
    return j.select(
        "ticker", "cik10D",
        F.concat(F.lit(FACTS_URL_PREFIX), cik, F.lit(".json")).alias("facts_url"),
        F.concat(F.lit(SUBMISSIONS_URL_PREFIX), cik, F.lit(".json")).alias("submissions_url"),
        "period1", "period2",
        F.concat(F.lit(CHART_URL_PREFIX), F.col("ticker"), F.lit("?period1="), F.col("period1").cast("string"),
                 F.lit("&period2="), F.col("period2").cast("string"), F.lit("&interval="), F.lit(interval))
        .alias("chart_url"),
    )
