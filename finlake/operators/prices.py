"""Share-price analytics over the stored daily prices.

Per-ticker series are first reduced to one row per ticker and trading day
(:func:`~finlake.operators.common.day_prices`), so each window below runs over at most
one row per calendar day of a ticker, whatever the volume of stored repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finlake.functions.dates import date_key_to_date, iso_to_date, month_label, quarter_label
from finlake.lake import tasks_for
from finlake.operators.common import asof_lookup, day_prices, valid_prices
from finlake.sources.payloads import clean_price
from finlake.functions.duckdb_sql import day_prices as sql_day_prices, iso_date, key_date


def _period_mean(prices: DataFrame, with_month: bool) -> DataFrame:
    d = date_key_to_date("yearMonthDay")
    keys = ["ticker", F.year(d).alias("_y"), F.quarter(d).alias("_q")]
    if with_month:
        keys.append(F.month(d).alias("_m"))
    return prices.select(*keys, clean_price("adjClose").alias("_p"))


def quarter_mean_price(prices: DataFrame) -> DataFrame:
    """Every price row with its ticker's mean close over the calendar quarter of that day.

    The mean ignores null and NaN closes, counts stored repeats, and includes later days
    of the quarter.  The means are computed by a grouped aggregate (partial aggregation
    before the shuffle) and joined back on ``(ticker, year, quarter)``, which keeps a
    heavily traded ticker spread over its quarters.
    """
    d = date_key_to_date("yearMonthDay")
    means = (_period_mean(prices, False).where(F.col("_y").isNotNull())
             .groupBy("ticker", "_y", "_q").agg(F.avg("_p").alias("quarter_meanADJclose")))
    p = prices.select("adjClose", "ticker", "yearMonthDay", F.year(d).alias("_y"), F.quarter(d).alias("_q"))
    return p.join(means, ["ticker", "_y", "_q"], "left").select(
        "adjClose", "ticker", "yearMonthDay", "quarter_meanADJclose")


def month_mean_price(prices: DataFrame) -> DataFrame:
    """Every price row with its ticker's mean close over the calendar month of that day."""
    d = date_key_to_date("yearMonthDay")
    means = (_period_mean(prices, True).where(F.col("_y").isNotNull())
             .groupBy("ticker", "_y", "_q", "_m").agg(F.avg("_p").alias("month_meanADJclose")))
    p = prices.select("adjClose", "ticker", "yearMonthDay", F.year(d).alias("_y"), F.quarter(d).alias("_q"),
                      F.month(d).alias("_m"))
    return p.join(means, ["ticker", "_y", "_q", "_m"], "left").select(
        "adjClose", "ticker", "yearMonthDay", "month_meanADJclose")


def monthly_price_summary(prices: DataFrame) -> DataFrame:
    """Per ticker and month: first, last, lowest, highest and mean day price, and day count."""
    dp = day_prices(prices).withColumn("month", month_label("day"))
    return dp.groupBy("ticker", "month").agg(
        F.min_by("price", "day").alias("first_price"),
        F.max_by("price", "day").alias("last_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("mean_price"),
        F.count(F.lit(1)).alias("n_days"),
    )


def rolling_mean_price(prices: DataFrame, window: int = 20) -> DataFrame:
    """Each ticker's trailing mean day price over its last ``window`` trading days."""
    dp = day_prices(prices)
    w = Window.partitionBy("ticker").orderBy("day").rowsBetween(-(window - 1), 0)
    return dp.select("ticker", "yearMonthDay", "price",
                     F.count(F.lit(1)).over(w).cast("int").alias("n_used"),
                     F.avg("price").over(w).alias("rolling_mean"))


def price_gaps(prices: DataFrame, max_days: int = 5) -> DataFrame:
    """Consecutive priced days of one ticker more than ``max_days`` calendar days apart."""
    days = valid_prices(prices).select("ticker", "day").distinct()
    w = Window.partitionBy("ticker").orderBy("day")
    nxt = days.withColumn("next_day", F.lead("day").over(w))
    gaps = nxt.withColumn("gap_days", F.datediff("next_day", "day")).where(F.col("gap_days") > max_days)
    return gaps.select("ticker", F.date_format("day", "yyyyMMdd").alias("gap_start"),
                       F.date_format("next_day", "yyyyMMdd").alias("gap_end"), "gap_days")


def price_volatility_by_quarter(prices: DataFrame) -> DataFrame:
    """Sample standard deviation of daily log returns per ticker and calendar quarter.

    Returns run between consecutive positive day prices and belong to the later day's
    quarter; volatility is null with fewer than two returns.
    """
    dp = day_prices(prices).where(F.col("price") > 0)
    w = Window.partitionBy("ticker").orderBy("day")
    r = dp.withColumn("prev", F.lag("price").over(w)).where(F.col("prev").isNotNull()) \
        .withColumn("ret", F.log(F.col("price") / F.col("prev")))
    return r.groupBy("ticker", quarter_label("day").alias("quarter")).agg(
        F.count(F.lit(1)).alias("n_returns"),
        F.when(F.count(F.lit(1)) >= 2, F.stddev_samp("ret")).alias("volatility"),
    )


def price_forward_fill(prices: DataFrame) -> DataFrame:
    """A price for every weekday of each ticker's span, carrying the last close forward.

    Each priced day gives its price to the weekdays from it until the ticker's next priced
    day.  So only priced days are sorted, in tasks whose number follows that of the rows;
    the filled days are written as they are made.
    """
    dp = day_prices(prices).select("ticker", "day", "price").repartition(tasks_for(prices), "ticker")
    following = F.lead("day").over(Window.partitionBy("ticker").orderBy("day"))
    spans = dp.withColumn("last", F.coalesce(F.date_sub(following, 1), F.col("day")))
    days = spans.select("ticker", "price", F.col("day").alias("source"), F.explode(F.sequence("day", "last")).alias("day")) \
        .where(F.dayofweek("day").between(2, 6))
    return days.select(
        "ticker", F.date_format("day", "yyyyMMdd").alias("yearMonthDay"), "price",
        (F.col("source") != F.col("day")).alias("filled"),
        F.date_format("source", "yyyyMMdd").alias("source_day"),
    )


def sector_daily_index(constituents: DataFrame, prices: DataFrame) -> DataFrame:
    """Equal-weight daily mean price per sector, each ticker weighted once per day.

    A ticker's sector is the smallest sector the constituent list gives it.
    """
    sectors = constituents.groupBy(F.col("Symbol").alias("ticker")).agg(F.min("GICS_Sector").alias("sector")) \
        .where(F.col("sector").isNotNull())
    dp = day_prices(prices)
    j = dp.join(sectors, "ticker")
    return j.groupBy("sector", "yearMonthDay").agg(
        F.count(F.lit(1)).alias("n_tickers"), F.avg("price").alias("mean_price"))


def approx_price_quantiles(prices: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of each ticker's valid closes per quarter.

    ``percentile_approx`` keeps a bounded-size sketch per group (rank error about
    ``1 / accuracy``); every stored row counts.
    """
    v = valid_prices(prices).withColumn("quarter", quarter_label("day"))
    q = v.groupBy("ticker", "quarter").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.percentile_approx("adjClose", [0.5, 0.9], accuracy).alias("_q"))
    return q.select("ticker", "quarter", "n_values", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def filing_price_reaction(filings: DataFrame, prices: DataFrame, horizon: int = 5) -> DataFrame:
    """Price change from each filing's day to ``horizon`` trading days later.

    Each distinct ``(ticker, accessionNumber)`` takes form and filing date from its row
    with the smallest filing date.  ``base_day`` is the last trading day on or before
    the filing date; ``later_day`` is the ``horizon``-th trading day after it.  The change is
    null where the base price is zero.
    """
    first = filings.groupBy("ticker", "accessionNumber").agg(
        F.min_by(F.struct("form", "filingDate"), F.struct("filingDate", "form")).alias("_f"))
    fl = first.select("ticker", "accessionNumber", F.col("_f.form").alias("form"),
                      F.col("_f.filingDate").alias("filingDate"))
    fl = fl.withColumn("day", iso_to_date("filingDate"))
    dp = day_prices(prices, how="max")
    trading = dp.withColumn("rn", F.row_number().over(Window.partitionBy("ticker").orderBy("day")))
    look = asof_lookup(fl.where(F.col("day").isNotNull()), trading.select("ticker", "day", "rn", "price"),
                       ["rn", "price"])
    later = trading.select("ticker", (F.col("rn") - horizon).alias("rn"),
                           F.col("day").alias("later_d"), F.col("price").alias("later_price"))
    base = look.select("ticker", "day", F.col("src_day").alias("base_d"), "rn",
                       F.col("price").alias("base_price"))
    base = base.join(later, ["ticker", "rn"], "left")
    j = fl.join(base, ["ticker", "day"], "left")
    return j.select(
        "ticker", "accessionNumber", "form", "filingDate",
        F.date_format("base_d", "yyyyMMdd").alias("base_day"),
        F.date_format("later_d", "yyyyMMdd").alias("later_day"),
        "base_price", "later_price",
        F.when(F.col("base_price") != 0, F.col("later_price") / F.col("base_price") - 1).alias("return_5d"),
    )

# --- reference SQL (DuckDB) -------------------------------------------------------------

def _period_mean_sql(with_month: bool) -> str:
    parts = ["year(d)", "quarter(d)"] + (["month(d)"] if with_month else [])
    name = "month_meanADJclose" if with_month else "quarter_meanADJclose"
    keys = " AND ".join(f"{p} = m.k{i}" for i, p in enumerate(parts))
    sel = ", ".join(f"{p} AS k{i}" for i, p in enumerate(parts))
    return f"""
WITH p AS (SELECT adjClose, ticker, yearMonthDay, {key_date('yearMonthDay')} AS d FROM daily_prices),
m AS (SELECT ticker, {sel}, avg(CASE WHEN NOT (lower((adjClose)::VARCHAR) LIKE '%nan%') THEN adjClose END) AS v
      FROM p WHERE d IS NOT NULL GROUP BY ALL)
SELECT p.adjClose, p.ticker, p.yearMonthDay, m.v AS {name}
FROM p LEFT JOIN m ON p.ticker = m.ticker AND {keys}
"""


QUARTER_MEAN_PRICE_SQL = _period_mean_sql(False)
MONTH_MEAN_PRICE_SQL = _period_mean_sql(True)

MONTHLY_PRICE_SUMMARY_SQL = f"""
SELECT ticker, strftime(d, '%Y-%m') AS month, arg_min(price, d) AS first_price, arg_max(price, d) AS last_price,
       min(price) AS min_price, max(price) AS max_price, avg(price) AS mean_price, count(*) AS n_days
FROM {sql_day_prices()} GROUP BY ticker, strftime(d, '%Y-%m')
"""

ROLLING_MEAN_PRICE_SQL = f"""
SELECT ticker, strftime(d, '%Y%m%d') AS yearMonthDay, price, (count(*) OVER w)::INT AS n_used,
       avg(price) OVER w AS rolling_mean
FROM {sql_day_prices()}
WINDOW w AS (PARTITION BY ticker ORDER BY d ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

PRICE_GAPS_SQL = f"""
WITH n AS (SELECT ticker, d, lead(d) OVER (PARTITION BY ticker ORDER BY d) AS nd FROM {sql_day_prices()})
SELECT ticker, strftime(d, '%Y%m%d') AS gap_start, strftime(nd, '%Y%m%d') AS gap_end, datediff('day', d, nd)::INT AS gap_days
FROM n WHERE datediff('day', d, nd) > 5
"""

PRICE_VOLATILITY_BY_QUARTER_SQL = f"""
WITH r AS (SELECT ticker, d, ln(price / lag(price) OVER (PARTITION BY ticker ORDER BY d)) AS ret
           FROM {sql_day_prices(extra_where='avg(adjClose) > 0')})
SELECT ticker, year(d) || '-Q' || quarter(d) AS quarter, count(*) AS n_returns,
       CASE WHEN count(*) >= 2 THEN stddev_samp(ret) END AS volatility
FROM r WHERE ret IS NOT NULL GROUP BY ticker, year(d) || '-Q' || quarter(d)
"""

PRICE_FORWARD_FILL_SQL = f"""
WITH dp AS {sql_day_prices()},
s AS (SELECT ticker, min(d) AS lo, max(d) AS hi FROM dp GROUP BY ticker),
days AS (SELECT ticker, unnest(generate_series(lo::TIMESTAMP, hi::TIMESTAMP, INTERVAL 1 DAY))::DATE AS d FROM s),
wd AS (SELECT * FROM days WHERE isodow(d) <= 5)
SELECT wd.ticker, strftime(wd.d, '%Y%m%d') AS yearMonthDay, dp.price, dp.d <> wd.d AS filled,
       strftime(dp.d, '%Y%m%d') AS source_day
FROM wd ASOF JOIN dp ON wd.ticker = dp.ticker AND wd.d >= dp.d
"""

FILING_PRICE_REACTION_SQL = f"""
WITH fl AS (SELECT ticker, accessionNumber, form, filingDate, {iso_date('filingDate')} AS fd
            FROM (SELECT *, row_number() OVER (PARTITION BY ticker, accessionNumber ORDER BY filingDate, form) AS rn
                  FROM filing_index) WHERE rn = 1),
t AS (SELECT ticker, d, price, row_number() OVER (PARTITION BY ticker ORDER BY d) AS rn FROM {sql_day_prices('max')}),
b AS (SELECT fl.*, t.d AS bd, t.price AS bp, t.rn AS brn FROM fl ASOF LEFT JOIN t ON fl.ticker = t.ticker AND fl.fd >= t.d)
SELECT b.ticker, b.accessionNumber, b.form, b.filingDate, strftime(b.bd, '%Y%m%d') AS base_day,
       strftime(l.d, '%Y%m%d') AS later_day, b.bp AS base_price, l.price AS later_price, l.price / nullif(b.bp, 0) - 1 AS return_5d
FROM b LEFT JOIN t l ON l.ticker = b.ticker AND l.rn = b.brn + 5
"""
