"""Reported figures as they were known at a time, and what follows for valuations.

A figure counts from the day it was filed, never earlier, so restatements and late filings do not
leak into the past.  Of the figures known at a time the one for the latest period counts: a running
maximum in the order of filing, not simply the last one filed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finlake.functions.dates import iso_to_date, period_days, quarter_label
from finlake.functions.duckdb_sql import day_prices as sql_day_prices, iso_date, valid_price
from finlake.operators.common import day_prices, ranked

#: The latest period wins; the other fields break ties.
FIGURE = ["end", "filed", "accessionNumber", "start", "val"]
COMBINATION = ["ticker", "finType", "period_type"]


def _dated_figures(facts: DataFrame) -> DataFrame:
    """Facts with a value, a valid end and a valid filing day, with ``period_type`` and ``filed_on``."""
    days = period_days("start", "end")
    kind = F.when(F.col("start").isNull(), "instant").when(days.between(80, 100), "quarter").when(days.between(350, 380), "annual")
    rows = facts.withColumn("period_type", kind).withColumn("filed_on", iso_to_date("filed"))
    valid = F.col("val").isNotNull() & ~F.isnan("val") & iso_to_date("end").isNotNull()
    return rows.where(valid & F.col("filed_on").isNotNull() & F.col("period_type").isNotNull())


def _figure() -> Column:
    return F.struct(*FIGURE)


def point_in_time_panel(facts: DataFrame) -> DataFrame:
    """Every figure as it was known at each month end.

    One row per ticker, concept, kind of period (``instant``, ``quarter`` of 80 to 100 days, ``annual`` of 350
    to 380) and month, from the first filing of that combination to the ticker's last filing.  Of what was
    filed by the month's last day (``as_of``), the figure with the latest ``end`` counts.

    Filings first collapse to one row a month, so the windows that follow are bounded by the calendar; each
    figure that becomes the known one is then spread over the months up to the next.

    Columns: ticker, finType, period_type, as_of, end, val, filed, accessionNumber.
    """
    used = _dated_figures(facts).withColumn("month", F.trunc("filed_on", "month"))
    monthly = used.groupBy(*COMBINATION, "month").agg(F.max(_figure()).alias("figure"))
    last = monthly.groupBy("ticker").agg(F.max("month").alias("last"))
    by_month = Window.partitionBy(*COMBINATION).orderBy("month")
    known = monthly.select(*COMBINATION, "month", F.max("figure").over(by_month).alias("figure"), F.lead("month").over(by_month).alias("next"))
    until = F.coalesce(F.add_months("next", -1), "last")
    months = F.explode(F.sequence("month", until, F.expr("interval 1 month"))).alias("month")
    return known.join(last, "ticker").select(*COMBINATION, months, "figure").select(
        *COMBINATION, F.date_format(F.last_day("month"), "yyyy-MM-dd").alias("as_of"),
        *[F.col("figure")[c].alias(c) for c in ("end", "val", "filed", "accessionNumber")])


def annual_figures(facts: DataFrame, concept: str) -> DataFrame:
    """Per ticker and filing day, the latest annual figure of ``concept`` filed that day: ``ticker, day, figure``."""
    annual = _dated_figures(facts.where(F.col("finType") == concept)).where("period_type = 'annual'")
    return annual.groupBy("ticker", F.col("filed_on").alias("day")).agg(F.max(_figure()).alias("figure"))


def price_earnings_history(facts: DataFrame, prices: DataFrame, concept: str) -> DataFrame:
    """Each trading day's price over the annual figure of ``concept`` filed before that day.

    ``eps`` and ``period_end`` are null until an annual figure is filed; ``pe`` is null without a positive one.
    Figures collapse to one row per filing day and join the days in one sorted pass a ticker.

    Columns: ticker, yearMonthDay, price, period_end, eps, pe.
    """
    known = annual_figures(facts, concept)
    days = day_prices(prices)
    # A figure counts from the day after its filing, so it sorts behind the trading day it was filed on.
    both = days.withColumn("figure", F.lit(None).cast(known.schema["figure"].dataType)).withColumn("filing", F.lit(False)).unionByName(
        known.withColumn("filing", F.lit(True)), allowMissingColumns=True)
    so_far = Window.partitionBy("ticker").orderBy("day", "filing").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn("figure", F.max("figure").over(so_far)).where("not filing")
    eps = F.col("figure.val")
    return found.select("ticker", "yearMonthDay", "price", F.col("figure.end").alias("period_end"), eps.alias("eps"),
                        F.when(eps > 0, F.col("price") / eps).alias("pe"))


def value_quintile_returns(facts: DataFrame, prices: DataFrame, concept: str, portfolios: int = 5) -> DataFrame:
    """Next-quarter returns of shares sorted by earnings yield into equal portfolios each quarter.

    A ticker enters with its last trading day of a quarter if it has an annual figure by then, a price above
    zero, and a trading day in the next quarter, whose last price gives the return.  Portfolio 1 holds the lowest
    yields (ties by ticker).

    Columns: quarter, portfolio, n_tickers, mean_yield, mean_return.
    """
    days = price_earnings_history(facts, prices, concept).withColumn("day", F.to_date("yearMonthDay", "yyyyMMdd"))
    number = F.year("day") * 4 + F.quarter("day")
    ends = days.groupBy("ticker", number.alias("n"), quarter_label("day").alias("quarter")).agg(F.max_by(F.struct("price", "eps"), "day").alias("e"))
    ends = ends.select("ticker", "n", "quarter", "e.price", "e.eps")
    later = ends.select("ticker", (F.col("n") - 1).alias("n"), F.col("price").alias("later"))
    formed = ends.where("eps is not null and price > 0").join(later, ["ticker", "n"]).select(
        "quarter", "ticker", (F.col("eps") / F.col("price")).alias("yield"), (F.col("later") / F.col("price") - 1).alias("return"))
    placed = ranked(formed, "quarter", ["yield", "ticker"])
    portfolio = F.ceil(portfolios * F.col("rank") / F.col("size")).cast("int").alias("portfolio")
    return placed.groupBy("quarter", portfolio).agg(
        F.count(F.lit(1)).alias("n_tickers"), F.avg("yield").alias("mean_yield"), F.avg("return").alias("mean_return"))


# --- reference SQL (DuckDB) -------------------------------------------------------------

_DATED = f"""SELECT *, {iso_date('filed')} AS fd, CASE WHEN start IS NULL THEN 'instant'
    WHEN {iso_date('"end"')} - {iso_date('start')} BETWEEN 80 AND 100 THEN 'quarter'
    WHEN {iso_date('"end"')} - {iso_date('start')} BETWEEN 350 AND 380 THEN 'annual' END AS period_type
  FROM reported_facts WHERE {valid_price('val')} AND {iso_date('"end"')} IS NOT NULL AND {iso_date('filed')} IS NOT NULL"""
_LATEST = '"end" DESC, filed DESC, accessionNumber DESC, start DESC NULLS LAST, val DESC'

POINT_IN_TIME_PANEL_SQL = f"""
WITH f AS (SELECT * FROM ({_DATED}) WHERE period_type IS NOT NULL),
s AS (SELECT ticker, max(fd) AS hi FROM f GROUP BY ticker),
c AS (SELECT ticker, finType, period_type, min(fd) AS lo FROM f GROUP BY ALL),
m AS (SELECT c.*, last_day(unnest(generate_series(date_trunc('month', lo)::TIMESTAMP, hi::TIMESTAMP, INTERVAL 1 MONTH))::DATE) AS d
      FROM c JOIN s USING (ticker))
SELECT m.ticker, m.finType, m.period_type, strftime(d, '%Y-%m-%d') AS as_of, "end", val, filed, accessionNumber
FROM m JOIN f ON m.ticker = f.ticker AND m.finType = f.finType AND m.period_type = f.period_type AND fd <= d
QUALIFY row_number() OVER (PARTITION BY m.ticker, m.finType, m.period_type, d ORDER BY {_LATEST}) = 1
"""


def price_earnings_history_sql(concept: str) -> str:
    """Every figure known on every day, of which the latest is kept."""
    return f"""
WITH f AS (SELECT * FROM ({_DATED}) WHERE period_type = 'annual' AND finType = '{concept}')
SELECT p.ticker, strftime(d, '%Y%m%d') AS yearMonthDay, price, "end" AS period_end, val AS eps, CASE WHEN val > 0 THEN price / val END AS pe
FROM {sql_day_prices()} p LEFT JOIN f ON p.ticker = f.ticker AND fd < d
QUALIFY row_number() OVER (PARTITION BY p.ticker, d ORDER BY {_LATEST}) = 1
"""


def value_quintile_returns_sql(concept: str) -> str:
    return f"""
WITH h AS (SELECT *, strptime(yearMonthDay, '%Y%m%d')::DATE AS d FROM ({price_earnings_history_sql(concept)})),
e AS (SELECT *, date_trunc('quarter', d)::DATE AS q FROM h
      QUALIFY row_number() OVER (PARTITION BY ticker, date_trunc('quarter', d) ORDER BY d DESC) = 1),
r AS (SELECT a.q, a.ticker, a.eps / a.price AS y, b.price / a.price - 1 AS ret,
             row_number() OVER (PARTITION BY a.q ORDER BY a.eps / a.price, a.ticker) AS k, count(*) OVER (PARTITION BY a.q) AS n
      FROM e a JOIN e b ON a.ticker = b.ticker AND b.q = (a.q + INTERVAL 3 MONTH)::DATE WHERE a.eps IS NOT NULL AND a.price > 0)
SELECT year(q) || '-Q' || quarter(q) AS quarter, ceil(5 * k / n)::INT AS portfolio, count(*) AS n_tickers, avg(y) AS mean_yield,
       avg(ret) AS mean_return
FROM r GROUP BY ALL
"""
