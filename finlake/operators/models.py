"""Sketches and statistical models over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finlake.functions.dates import iso_to_date, period_days
from finlake.operators.facts import latest_fact_values, quarter_means
from finlake.functions.duckdb_sql import iso_date


def approx_distinct_concepts(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct concepts each ticker reports (HyperLogLog++)."""
    return facts.groupBy("ticker").agg(F.approx_count_distinct("finType", rsd).alias("n_concepts"))


def approx_heavy_tickers(facts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` tickers with the most stored fact rows, with their share of all rows.

    Counting per ticker is a grouped count with map-side partial aggregation: each task
    sends one row per ticker it saw, so the shuffle is bounded by tasks x tickers however
    skewed the rows are.  The counts are exact, which is within any approximation bound;
    the top-k is taken with a bounded ``limit`` after ordering.
    """
    counts = facts.groupBy("ticker").agg(F.count(F.lit(1)).alias("est_rows"))
    total = facts.select(F.count(F.lit(1))).scalar()
    top = counts.orderBy(F.desc("est_rows"), "ticker").limit(k)
    return top.select("ticker", "est_rows", (F.col("est_rows") / total).alias("share"))


def price_fundamental_regression(facts: DataFrame, prices: DataFrame, concept: str,
                                 min_points: int = 3) -> DataFrame:
    """Per ticker least-squares line ``quarter_mean = intercept + slope * val``.

    Points are the latest values of ``concept`` over quarterly periods (80 to 100 days),
    one per period, beside the mean close of the calendar quarter containing the period
    end.  The fit uses only grouped moments (``covar_pop``, ``var_pop``, ``corr``), so it
    is one aggregation with partial aggregation.
    """
    lv = latest_fact_values(facts.where(F.col("finType") == F.lit(concept)))
    e = iso_to_date("end")
    pts = (lv.withColumn("_len", period_days("start", "end")).where(F.col("_len").between(80, 100))
             .where(~F.isnan("val")).withColumn("_y", F.year(e)).withColumn("_q", F.quarter(e)))
    pts = pts.join(quarter_means(prices), ["ticker", "_y", "_q"]).where(F.col("quarter_mean").isNotNull())
    g = pts.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop("val", "quarter_mean").alias("_cov"),
        F.var_pop("val").alias("_vx"),
        F.avg("val").alias("_mx"),
        F.avg("quarter_mean").alias("_my"),
        F.corr("val", "quarter_mean").alias("_r"),
        F.var_pop("quarter_mean").alias("_vy"),
    ).where((F.col("n") >= min_points) & (F.col("_vx") > 0))
    slope = F.col("_cov") / F.col("_vx")
    r2 = F.when(F.col("_vy") > 0, F.col("_r") * F.col("_r"))
    return g.select("ticker", "n", slope.alias("slope"), (F.col("_my") - slope * F.col("_mx")).alias("intercept"),
                    r2.alias("r2"))

# --- reference SQL (DuckDB) -------------------------------------------------------------


def price_fundamental_regression_sql(concept: str) -> str:
    """Reference SQL of :func:`price_fundamental_regression` for one concept."""
    from finlake.operators.facts import LATEST_FACT_VALUES_SQL, QUARTER_MEANS_SQL
    c = "'" + concept.replace("'", "''") + "'"
    return f"""
WITH lv AS ({LATEST_FACT_VALUES_SQL}),
pts AS (SELECT lv.ticker, lv.val AS x, qm.quarter_mean AS y
        FROM lv JOIN ({QUARTER_MEANS_SQL}) qm
          ON lv.ticker = qm.ticker AND year({iso_date('lv."end"')}) = qm.y AND quarter({iso_date('lv."end"')}) = qm.q
        WHERE lv.finType = {c} AND NOT (lower((lv.val)::VARCHAR) LIKE '%nan%') AND qm.quarter_mean IS NOT NULL
          AND datediff('day', {iso_date('lv.start')}, {iso_date('lv."end"')}) BETWEEN 80 AND 100)
SELECT ticker, count(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       CASE WHEN var_pop(y) > 0 THEN power(corr(x, y), 2) END AS r2
FROM pts GROUP BY ticker HAVING count(*) >= 3 AND var_pop(x) > 0
"""
