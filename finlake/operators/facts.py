"""Analytics over the stored reported facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finlake.functions.dates import date_key_to_date, iso_to_date, period_days
from finlake.schemas import STORED_FACT_COLUMNS
from finlake.functions.duckdb_sql import iso_date, key_date

PERIOD_KEY = ["ticker", "finType", "start", "end"]


def latest_fact_values(facts: DataFrame) -> DataFrame:
    """The current value of every reported period: the most recently filed one.

    Groups by ``(ticker, finType, start, end)`` (null start equals null start).  The
    value comes from the row with the greatest ``filed``, then ``accessionNumber``, then
    ``val`` (NaN above every number).  ``n_reports`` counts distinct filings.  A grouped
    ``max_by`` runs with partial aggregation, and the key includes concept and period, so a
    heavy filer spreads over many groups.
    """
    g = facts.groupBy(*PERIOD_KEY).agg(
        F.max_by(F.struct("val", "accessionNumber", "filed"), F.struct("filed", "accessionNumber", "val")).alias("_l"),
        F.count_distinct("accessionNumber").alias("n_reports"),
    )
    return g.select(*PERIOD_KEY, F.col("_l.val").alias("val"), F.col("_l.accessionNumber").alias("accessionNumber"),
                    F.col("_l.filed").alias("filed"), "n_reports")


def restated_facts(facts: DataFrame) -> DataFrame:
    """Reported periods whose value changed between filings: first and latest value."""
    v = facts.where(~F.isnan("val"))
    g = v.groupBy(*PERIOD_KEY).agg(
        F.min_by("val", F.struct("filed", "accessionNumber", "val")).alias("first_val"),
        F.max_by("val", F.struct("filed", "accessionNumber", "val")).alias("last_val"),
        F.count_distinct("val").alias("n_values"),
    ).where(F.col("n_values") >= 2)
    return g.select(*PERIOD_KEY, "first_val", "last_val", "n_values",
                    (F.col("last_val") - F.col("first_val")).alias("change"))


def annual_growth(facts: DataFrame) -> DataFrame:
    """Year-over-year growth of every annual figure, from each period's latest value.

    Annual periods last 350 to 380 days.  The previous period is the same ticker's and
    concept's annual period ending 350 to 380 days earlier (the latest such end), found
    with a range window over the day number of ``end`` -- no self-join, so no pairs are
    formed within a concept's history.
    """
    lv = latest_fact_values(facts)
    s, e = iso_to_date("start"), iso_to_date("end")
    annual = lv.withColumn("_len", F.datediff(e, s)).where(
        F.col("_len").between(350, 380) & ~F.isnan("val")).withColumn("_e", F.unix_date(e))
    w = Window.partitionBy("ticker", "finType").orderBy("_e").rangeBetween(-380, -350)
    prev = F.max_by(F.struct(F.col("end").alias("pe"), F.col("val").alias("pv")), F.struct("_e", "start")).over(w)
    out = annual.withColumn("_p", prev)
    return out.select(
        "ticker", "finType", "start", "end", "val",
        F.col("_p.pe").alias("prev_end"), F.col("_p.pv").alias("prev_val"),
        F.when(F.col("_p.pv") != 0, F.col("val") / F.col("_p.pv") - 1).alias("growth"),
    )


def standalone_quarters(facts: DataFrame) -> DataFrame:
    """Every figure by single quarter, including quarters reported only inside longer periods.

    A quarter (80 to 100 days) is reported as such, or derived from two periods with the same start whose
    ends lie a quarter apart: the longer one's value less the shorter one's.  For each end a reported quarter
    wins over derived ones, then the one that starts last.  The shorter period is found by a range window
    over the ends of one start, so no pairs are formed.

    Columns: ticker, finType, end, start, val, derived.
    """
    periods = latest_fact_values(facts).withColumn("_s", iso_to_date("start")).withColumn("_e", iso_to_date("end"))
    periods = periods.where((F.col("_e") > F.col("_s")) & F.col("val").isNotNull() & ~F.isnan("val"))
    reported = periods.where(F.datediff("_e", "_s").between(80, 100)).select(
        "ticker", "finType", "end", F.col("_s").alias("from"), F.col("_s").alias("since"), "val", F.lit(False).alias("derived"))
    shorter = Window.partitionBy("ticker", "finType", "start").orderBy(F.unix_date("_e")).rangeBetween(-100, -80)
    nested = periods.withColumn("_p", F.max(F.struct(F.col("_e").alias("e"), F.col("val").alias("v"))).over(shorter)).where("_p is not null")
    derived = nested.select("ticker", "finType", "end", F.date_add("_p.e", 1).alias("from"), F.col("_s").alias("since"),
                            (F.col("val") - F.col("_p.v")).alias("val"), F.lit(True).alias("derived"))
    best = reported.unionByName(derived).groupBy("ticker", "finType", "end").agg(
        F.max_by(F.struct("from", "val", "derived"), F.struct(~F.col("derived"), "from", "since")).alias("q"))
    return best.select("ticker", "finType", "end", F.date_format("q.from", "yyyy-MM-dd").alias("start"), "q.val", "q.derived")


def concept_coverage(facts: DataFrame) -> DataFrame:
    """Per concept: distinct tickers, rows, and the span of valid period ends."""
    valid_end = F.when(iso_to_date("end").isNotNull(), F.col("end"))
    return facts.groupBy("finType").agg(
        F.count_distinct("ticker").alias("n_tickers"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min(valid_end).alias("first_end"),
        F.max(valid_end).alias("last_end"),
    )


def concept_wide_table(facts: DataFrame, concepts: tuple[str, str, str]) -> DataFrame:
    """Chosen concepts side by side per ticker and date key, each its latest filed value.

    Ties on ``filed`` go to the greater accession number, then the greater start (a null
    start is smallest), then the greater value.  The pivot lists its values explicitly,
    so Spark does not scan for them.
    """
    c = list(concepts)
    rows = facts.where(F.col("finType").isin(c))
    best = rows.groupBy("ticker", "yearMonthDay", "finType").agg(
        F.max_by("val", F.struct("filed", "accessionNumber", "start", "val")).alias("v"))
    wide = best.groupBy("ticker", "yearMonthDay").pivot("finType", c).agg(F.first("v"))
    return wide.select("ticker", "yearMonthDay", *[F.col(f"`{name}`").alias(f"value_{i + 1}")
                                                   for i, name in enumerate(c)])


def quarter_means(prices: DataFrame) -> DataFrame:
    """Mean valid close per ticker and calendar quarter: ``ticker, _y, _q, quarter_mean``."""
    d = date_key_to_date("yearMonthDay")
    p = prices.select("ticker", F.year(d).alias("_y"), F.quarter(d).alias("_q"),
                      F.when(~F.isnan("adjClose"), F.col("adjClose")).alias("_p"))
    return p.where(F.col("_y").isNotNull()).groupBy("ticker", "_y", "_q").agg(F.avg("_p").alias("quarter_mean"))


def quarterly_fundamentals_vs_price(facts: DataFrame, prices: DataFrame) -> DataFrame:
    """Each quarterly figure (80 to 100 day period) beside its end quarter's mean price."""
    e = iso_to_date("end")
    q = facts.withColumn("period_days", period_days("start", "end")) \
        .where(F.col("period_days").between(80, 100)) \
        .withColumn("_y", F.year(e)).withColumn("_q", F.quarter(e))
    j = q.join(quarter_means(prices), ["ticker", "_y", "_q"], "left")
    return j.select("ticker", "finType", "start", "end", "val", "accessionNumber",
                    F.col("period_days").cast("int").alias("period_days"), "quarter_mean")


def fact_anomaly_scores(facts: DataFrame, min_group: int = 4, threshold: float = 3.0) -> DataFrame:
    """z-score of every current value against its ticker's and concept's history.

    Groups are ``(ticker, finType, period length in days)``; groups of at least
    ``min_group`` values with non-zero population deviation are scored.  Group statistics
    come from a grouped aggregate joined back on the group key.
    """
    # A missing or invalid period gets its own group; the sentinel lies outside any
    # real day count, so the group key can be joined with plain equality.
    no_period = -(2 ** 31)
    lv = latest_fact_values(facts).where(~F.isnan("val")) \
        .withColumn("_len", F.coalesce(period_days("start", "end"), F.lit(no_period)))
    keys = ["ticker", "finType", "_len"]
    stats = lv.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.avg("val").alias("_mu"),
                                  F.stddev_pop("val").alias("_sd")) \
        .where((F.col("_n") >= min_group) & (F.col("_sd") > 0))
    j = lv.join(stats, keys)
    z = (F.col("val") - F.col("_mu")) / F.col("_sd")
    return j.select("ticker", "finType", "start", "end", "val", z.alias("z"), (F.abs(z) > threshold).alias("flagged"))


def shares_outstanding_changes(facts: DataFrame, concept: str = "SharesOutstanding") -> DataFrame:
    """Change in reported shares outstanding between consecutive instants of a ticker.

    Instants are the latest values of ``concept`` with no start and a valid ISO end, one
    per (ticker, end).  Each instant after a ticker's first gets the previous instant's
    end and value, the change and the relative change (null when the previous value is
    0).  The window runs over one row per ticker and period end.

    Columns: ticker, end, shares, prev_end, prev_shares, change, pct_change.
    """
    lv = latest_fact_values(facts.where(F.col("finType") == F.lit(concept)))
    inst = lv.where(F.col("start").isNull() & iso_to_date("end").isNotNull() & ~F.isnan("val")) \
        .select("ticker", "end", F.col("val").alias("shares"))
    w = Window.partitionBy("ticker").orderBy("end")
    out = inst.withColumn("prev_end", F.lag("end").over(w)).withColumn("prev_shares", F.lag("shares").over(w)) \
        .where(F.col("prev_end").isNotNull())
    return out.select("ticker", "end", "shares", "prev_end", "prev_shares",
                      (F.col("shares") - F.col("prev_shares")).alias("change"),
                      F.when(F.col("prev_shares") != 0, F.col("shares") / F.col("prev_shares") - 1).alias("pct_change"))


def union_batches(stored: DataFrame, decoded: DataFrame) -> DataFrame:
    """Stored facts stacked with freshly decoded facts by column name, duplicates kept.

    Columns missing on one side (``fetch_id``, ``monthWindow``) are null there.
    """
    u = stored.select(*STORED_FACT_COLUMNS).unionByName(decoded, allowMissingColumns=True)
    return u.select(*STORED_FACT_COLUMNS, F.col("fetch_id").cast("bigint"), F.col("monthWindow").cast("int"))


def sampled_facts(facts: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A Bernoulli sample of the stored facts: each row kept with probability ``fraction``.

    A row is chosen by a hash of the seed, its file and its place in the file, so the sample
    does not depend on how a scan is split into tasks.  ``facts`` reads files directly.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return facts.where(F.pmod(place, F.lit(10**9)) < int(fraction * 10**9)).select(*STORED_FACT_COLUMNS)

# --- reference SQL (DuckDB) -------------------------------------------------------------

LATEST_FACT_VALUES_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, finType, start, "end"
                               ORDER BY filed DESC, accessionNumber DESC, val DESC) AS rn
  FROM reported_facts),
n AS (SELECT ticker, finType, start, "end", count(DISTINCT accessionNumber) AS n_reports
      FROM reported_facts GROUP BY ticker, finType, start, "end")
SELECT r.ticker, r.finType, r.start, r."end", r.val, r.accessionNumber, r.filed, n.n_reports
FROM r JOIN n ON r.ticker = n.ticker AND r.finType = n.finType AND r.start IS NOT DISTINCT FROM n.start
             AND r."end" IS NOT DISTINCT FROM n."end"
WHERE r.rn = 1
"""

RESTATED_FACTS_SQL = """
WITH v AS (SELECT * FROM reported_facts WHERE NOT (lower((val)::VARCHAR) LIKE '%nan%')),
g AS (SELECT ticker, finType, start, "end", count(DISTINCT val) AS n_values FROM v
      GROUP BY ticker, finType, start, "end" HAVING count(DISTINCT val) >= 2),
o AS (SELECT *, row_number() OVER (PARTITION BY ticker, finType, start, "end" ORDER BY filed, accessionNumber, val) AS a,
             row_number() OVER (PARTITION BY ticker, finType, start, "end"
                                ORDER BY filed DESC, accessionNumber DESC, val DESC) AS b FROM v)
SELECT g.ticker, g.finType, g.start, g."end", f.val AS first_val, l.val AS last_val, g.n_values, l.val - f.val AS change
FROM g
JOIN o f ON f.a = 1 AND f.ticker = g.ticker AND f.finType = g.finType AND f.start IS NOT DISTINCT FROM g.start
          AND f."end" IS NOT DISTINCT FROM g."end"
JOIN o l ON l.b = 1 AND l.ticker = g.ticker AND l.finType = g.finType AND l.start IS NOT DISTINCT FROM g.start
          AND l."end" IS NOT DISTINCT FROM g."end"
"""

CONCEPT_COVERAGE_SQL = f"""
SELECT finType, count(DISTINCT ticker) AS n_tickers, count(*) AS n_rows,
       min(CASE WHEN {iso_date('"end"')} IS NOT NULL THEN "end" END) AS first_end,
       max(CASE WHEN {iso_date('"end"')} IS NOT NULL THEN "end" END) AS last_end
FROM reported_facts GROUP BY finType
"""

ANNUAL_GROWTH_SQL = f"""
WITH lv AS ({LATEST_FACT_VALUES_SQL}),
a AS (SELECT *, {iso_date('"end"')} AS ed FROM lv
      WHERE datediff('day', {iso_date('start')}, {iso_date('"end"')}) BETWEEN 350 AND 380 AND NOT (lower((val)::VARCHAR) LIKE '%nan%')),
p AS (SELECT a.ticker, a.finType, a.start, a."end", a.val, b."end" AS pe, b.val AS pv,
             row_number() OVER (PARTITION BY a.ticker, a.finType, a.start, a."end" ORDER BY b.ed DESC, b.start DESC) AS rn
      FROM a LEFT JOIN a b ON a.ticker = b.ticker AND a.finType = b.finType
                           AND datediff('day', b.ed, a.ed) BETWEEN 350 AND 380)
SELECT ticker, finType, start, "end", val, pe AS prev_end, pv AS prev_val,
       CASE WHEN pv <> 0 THEN val / pv - 1 END AS growth
FROM p WHERE rn = 1
"""

QUARTER_MEANS_SQL = f"""
SELECT ticker, year(d) AS y, quarter(d) AS q, avg(CASE WHEN NOT (lower((adjClose)::VARCHAR) LIKE '%nan%') THEN adjClose END) AS quarter_mean
FROM (SELECT ticker, adjClose, {key_date('yearMonthDay')} AS d FROM daily_prices)
WHERE d IS NOT NULL GROUP BY ticker, year(d), quarter(d)
"""

QUARTERLY_FUNDAMENTALS_VS_PRICE_SQL = f"""
WITH f AS (SELECT *, datediff('day', {iso_date('start')}, {iso_date('"end"')}) AS pdays, {iso_date('"end"')} AS ed
           FROM reported_facts),
qm AS ({QUARTER_MEANS_SQL})
SELECT f.ticker, f.finType, f.start, f."end", f.val, f.accessionNumber, f.pdays::INT AS period_days, qm.quarter_mean
FROM f LEFT JOIN qm ON f.ticker = qm.ticker AND year(f.ed) = qm.y AND quarter(f.ed) = qm.q
WHERE f.pdays BETWEEN 80 AND 100
"""

FACT_ANOMALY_SCORES_SQL = f"""
WITH lv AS ({LATEST_FACT_VALUES_SQL}),
g AS (SELECT *, coalesce(datediff('day', {iso_date('start')}, {iso_date('"end"')}), -2147483648) AS len
      FROM lv WHERE NOT (lower((val)::VARCHAR) LIKE '%nan%')),
s AS (SELECT ticker, finType, len, avg(val) AS mu, stddev_pop(val) AS sd FROM g GROUP BY ticker, finType, len
      HAVING count(*) >= 4 AND stddev_pop(val) > 0)
SELECT g.ticker, g.finType, g.start, g."end", g.val, (g.val - s.mu) / s.sd AS z, abs((g.val - s.mu) / s.sd) > 3 AS flagged
FROM g JOIN s ON g.ticker = s.ticker AND g.finType = s.finType AND g.len = s.len
"""


def concept_wide_table_sql(c1: str, c2: str, c3: str) -> str:
    """Reference SQL of :func:`concept_wide_table` for three concept names."""
    q = lambda s: "'" + s.replace("'", "''") + "'"
    return f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY ticker, yearMonthDay, finType
                                        ORDER BY filed DESC, accessionNumber DESC, start DESC NULLS LAST, val DESC) AS rn
           FROM reported_facts WHERE finType IN ({q(c1)}, {q(c2)}, {q(c3)}))
SELECT ticker, yearMonthDay,
       max(CASE WHEN finType = {q(c1)} THEN val END) AS value_1,
       max(CASE WHEN finType = {q(c2)} THEN val END) AS value_2,
       max(CASE WHEN finType = {q(c3)} THEN val END) AS value_3
FROM r WHERE rn = 1 GROUP BY ticker, yearMonthDay
"""

SHARES_OUTSTANDING_CHANGES_SQL = f"""
WITH lv AS ({LATEST_FACT_VALUES_SQL}),
i AS (SELECT ticker, "end", val AS shares FROM lv
      WHERE finType = 'SharesOutstanding' AND start IS NULL AND {iso_date('"end"')} IS NOT NULL
        AND NOT (lower((val)::VARCHAR) LIKE '%nan%')),
o AS (SELECT *, lag("end") OVER (PARTITION BY ticker ORDER BY "end") AS prev_end,
             lag(shares) OVER (PARTITION BY ticker ORDER BY "end") AS prev_shares FROM i)
SELECT ticker, "end", shares, prev_end, prev_shares, shares - prev_shares AS change,
       CASE WHEN prev_shares <> 0 THEN shares / prev_shares - 1 END AS pct_change
FROM o WHERE prev_end IS NOT NULL
"""

STANDALONE_QUARTERS_SQL = f"""
WITH p AS (SELECT *, {iso_date('start')} AS s, {iso_date('"end"')} AS e FROM ({LATEST_FACT_VALUES_SQL})
           WHERE val IS NOT NULL AND NOT (lower(val::VARCHAR) LIKE '%nan%')),
v AS (SELECT * FROM p WHERE e > s),
q AS (SELECT ticker, finType, "end", s AS f, s AS since, val, FALSE AS derived FROM v WHERE e - s BETWEEN 80 AND 100
      UNION ALL
      SELECT l.ticker, l.finType, l."end", k.e + 1, l.s, l.val - k.val, TRUE
      FROM v l JOIN v k ON l.ticker = k.ticker AND l.finType = k.finType AND l.s = k.s AND l.e - k.e BETWEEN 80 AND 100)
SELECT ticker, finType, "end", strftime(f, '%Y-%m-%d') AS start, val, derived FROM q
QUALIFY row_number() OVER (PARTITION BY ticker, finType, "end" ORDER BY derived, f DESC, since DESC) = 1
"""
