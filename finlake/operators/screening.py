"""Screening shares: the latest figures of every index constituent, and which figures move with the share price."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finlake.functions.dates import iso_to_date
from finlake.functions.duckdb_sql import day_prices as sql_day_prices, iso_date
from finlake.lake import checkpoint
from finlake.operators.common import asof_lookup, day_prices, ranked
from finlake.operators.facts import ANNUAL_GROWTH_SQL, LATEST_FACT_VALUES_SQL, annual_growth, latest_fact_values
from finlake.operators.history import annual_figures, price_earnings_history_sql


def _last_prices(prices: DataFrame) -> DataFrame:
    """Each ticker's last priced day, its price, and the price at least 365 days earlier."""
    whole = Window.partitionBy("ticker")
    days = day_prices(prices).withColumn("last", F.max("day").over(whole))
    year_ago = F.when(F.col("day") <= F.date_sub("last", 365), F.col("day"))
    return days.groupBy("ticker", "last").agg(F.max_by("price", "day").alias("price"), F.max_by("price", year_ago).alias("price_year_ago"))


def company_screener(constituents: DataFrame, filings: DataFrame, prices: DataFrame, facts: DataFrame,
                     earnings: str, shares: str) -> DataFrame:
    """One line for each index constituent, valued on its own last trading day.

    ``eps`` is the latest annual figure of ``earnings`` filed before that day, and the market value takes the
    latest count of ``shares`` outstanding for a date not after it.  A value is null if anything it needs is
    missing or its divisor is 0; ``pe`` is null without positive earnings.  Names and sectors given differently
    for one symbol count by the smallest.

    Prices are read once; every other input first collapses to a few rows a ticker, so nothing wide is joined.

    Columns: ticker, company, sector, last_filed, last_day, price, return_1y, eps, pe, market_value.
    """
    companies = constituents.where(F.col("Symbol").isNotNull()).groupBy(F.col("Symbol").alias("ticker")).agg(
        F.min("Security").alias("company"), F.min("GICS_Sector").alias("sector"))
    filed = filings.where(iso_to_date("filingDate").isNotNull()).groupBy("ticker").agg(F.max("filingDate").alias("last_filed"))
    last = checkpoint(companies.join(_last_prices(prices), "ticker", "left"))
    day = last.select("ticker", "last")
    eps = annual_figures(facts, earnings).join(day, "ticker").where(F.col("day") < F.col("last")).groupBy("ticker").agg(
        F.max("figure")["val"].alias("eps"))
    counts = latest_fact_values(facts.where((F.col("finType") == shares) & F.col("start").isNull()))
    counts = counts.join(day, "ticker").where(iso_to_date("end") <= F.col("last")).groupBy("ticker").agg(
        F.max(F.struct("end", "val"))["val"].alias("shares"))
    price, before = F.col("price"), F.col("price_year_ago")
    return last.join(filed, "ticker", "left").join(eps, "ticker", "left").join(counts, "ticker", "left").select(
        "ticker", "company", "sector", "last_filed", F.date_format("last", "yyyyMMdd").alias("last_day"), "price",
        F.when(before != 0, price / before - 1).alias("return_1y"), "eps",
        F.when(F.col("eps") > 0, price / F.col("eps")).alias("pe"), (price * F.col("shares")).alias("market_value"))


def _mean_ranks(points: DataFrame, value: str) -> DataFrame:
    """The rank of each distinct ``value`` within its concept; equal values share their mean rank."""
    places = ranked(points.select("finType", value, "ticker", "start", "end"), "finType", [value, "ticker", "start", "end"])
    return places.groupBy("finType", value).agg(F.avg("rank").alias(f"{value}_rank"))


def growth_return_correlation(facts: DataFrame, prices: DataFrame, max_days: int = 10, min_points: int = 3) -> DataFrame:
    """Per concept, the rank correlation of annual growth with the share return over the same year.

    A year's return runs between the last prices on or before its two period ends.  Years are left out if either
    price is missing or more than ``max_days`` old, or the first is not above zero, and so are concepts with fewer than
    ``min_points`` years.  The correlation is null if all growths or all returns of a concept are equal.

    Ranks come from sorted ranges, so a concept that everyone reports is ranked by many tasks.

    Columns: finType, n_points, n_tickers, rank_correlation.
    """
    years = checkpoint(annual_growth(facts).where("growth is not null").select(
        "ticker", "finType", "start", "end", "growth", iso_to_date("prev_end").alias("first"), iso_to_date("end").alias("last")))
    days = years.select("ticker", F.explode(F.array("first", "last")).alias("day"))
    series = day_prices(prices, how="max").select("ticker", "day", "price")
    recent = asof_lookup(days, series, ["price"]).where(F.datediff("day", "src_day") <= max_days)
    first, last = (recent.select("ticker", F.col("day").alias(end), F.col("price").alias(f"{end}_price")) for end in ("first", "last"))
    points = years.join(first.where("first_price > 0"), ["ticker", "first"]).join(last, ["ticker", "last"])
    points = checkpoint(points.withColumn("return", F.col("last_price") / F.col("first_price") - 1))
    placed = points.join(_mean_ranks(points, "growth"), ["finType", "growth"]).join(_mean_ranks(points, "return"), ["finType", "return"])
    x, y = "growth_rank", "return_rank"
    found = placed.groupBy("finType").agg(
        F.count(F.lit(1)).alias("n_points"), F.count_distinct("ticker").alias("n_tickers"),
        F.covar_pop(x, y).alias("both"), (F.stddev_pop(x) * F.stddev_pop(y)).alias("spread"))
    return found.where(F.col("n_points") >= min_points).select(
        "finType", "n_points", "n_tickers", F.when(F.col("spread") > 0, F.col("both") / F.col("spread")).alias("rank_correlation"))


# --- reference SQL (DuckDB) -------------------------------------------------------------

def company_screener_sql(earnings: str, shares: str) -> str:
    """Over the input tables and ``index_constituents``, the decoded constituent rows."""
    return f"""
WITH h AS (SELECT *, strptime(yearMonthDay, '%Y%m%d')::DATE AS d FROM ({price_earnings_history_sql(earnings)})),
l AS (SELECT * FROM h QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY d DESC) = 1),
b AS (SELECT h.ticker, h.price FROM h JOIN l ON h.ticker = l.ticker AND h.d <= l.d - 365
      QUALIFY row_number() OVER (PARTITION BY h.ticker ORDER BY h.d DESC) = 1),
s AS (SELECT v.ticker, v.val FROM ({LATEST_FACT_VALUES_SQL}) v JOIN l ON v.ticker = l.ticker AND {iso_date('v."end"')} <= l.d
      WHERE v.finType = '{shares}' AND v.start IS NULL QUALIFY row_number() OVER (PARTITION BY v.ticker ORDER BY v."end" DESC) = 1),
f AS (SELECT ticker, max(filingDate) AS last_filed FROM filing_index WHERE {iso_date('filingDate')} IS NOT NULL GROUP BY ticker),
c AS (SELECT Symbol AS ticker, min(Security) AS company, min(GICS_Sector) AS sector FROM index_constituents
      WHERE Symbol IS NOT NULL GROUP BY Symbol)
SELECT c.ticker, company, sector, last_filed, l.yearMonthDay AS last_day, l.price, l.price / nullif(b.price, 0) - 1 AS return_1y,
       l.eps, l.pe, l.price * s.val AS market_value
FROM c LEFT JOIN l USING (ticker) LEFT JOIN b USING (ticker) LEFT JOIN s USING (ticker) LEFT JOIN f USING (ticker)
"""


GROWTH_RETURN_CORRELATION_SQL = f"""
WITH g AS (SELECT ticker, finType, growth, {iso_date('prev_end')} AS a, {iso_date('"end"')} AS b FROM ({ANNUAL_GROWTH_SQL}) WHERE growth IS NOT NULL),
c AS {sql_day_prices('max')},
p AS (SELECT g.*, c.price AS pa FROM g ASOF JOIN c ON g.ticker = c.ticker AND g.a >= c.d WHERE g.a - c.d <= 10 AND c.price > 0),
q AS (SELECT p.ticker, finType, growth, c.price / pa - 1 AS ret FROM p ASOF JOIN c ON p.ticker = c.ticker AND p.b >= c.d WHERE p.b - c.d <= 10),
r AS (SELECT finType, ticker, rank() OVER (PARTITION BY finType ORDER BY growth) + count(*) OVER (PARTITION BY finType, growth) / 2 AS x,
             rank() OVER (PARTITION BY finType ORDER BY ret) + count(*) OVER (PARTITION BY finType, ret) / 2 AS y FROM q)
SELECT finType, count(*) AS n_points, count(DISTINCT ticker) AS n_tickers,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS rank_correlation
FROM r GROUP BY finType HAVING count(*) >= 3
"""
