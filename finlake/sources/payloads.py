"""Decoders for downloaded payload tables.

Each payload table holds one fetched document per row (``fetch_id, ticker, ..., status,
body``).  A decoder parses every body once with ``from_json`` against a schema that
declares only the fields it reads, classifies the payload (usable, or the first reason it
is not), and expands usable payloads into table rows with generators.  Everything stays
inside the JVM; no Python runs per row.

Reasons, in the order they are tested:

``http_status``     the fetch did not return 200;
``malformed_json``  the body is empty or is not one JSON value (HTML error pages, truncated
                    text, text after the value);
``missing_data``    it is JSON but the part the decoder needs is absent or null;
``unequal_arrays``  parallel arrays that must line up differ in length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finlake.functions.dates import date_key, date_key_to_date, epoch_to_date, iso_to_date, month_window
from finlake.functions.ids import cik10, filing_url
from finlake.schemas import (
    CHART_DOC_DDL,
    CONCEPT_DDL,
    CORRUPT_COLUMN,
    FACTS_OUTLINE_DDL,
    FILING_ARRAYS,
    SUBMISSIONS_DOC_DDL,
)

SOURCES = ("facts", "submissions", "chart")


def spread_payloads(rows: DataFrame) -> DataFrame:
    """Deal rows out evenly, in partitions sized by their bytes, before a costly parse.

    Payload tables hold few, large rows, so one row group can carry many documents.  Adaptive
    execution picks the number of partitions from the measured size, whatever the scan and the
    cluster look like.  A stream is left as it is; its micro-batches can be spread one by one.
    """
    return rows if rows.isStreaming else rows.hint("rebalance")


def read_payloads(spark, data_dir: str, name: str) -> DataFrame:
    """Read a payload table from ``data_dir`` and spread it for parsing."""
    from finlake.sources.tables import read_input
    return spread_payloads(read_input(spark, data_dir, name))


def _parse(payloads: DataFrame, doc_ddl: str) -> DataFrame:
    """Add ``doc``: the body parsed against ``doc_ddl`` plus a corrupt-record column."""
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN}
    return payloads.withColumn("doc", F.from_json("body", f"{doc_ddl}, {CORRUPT_COLUMN} string", options))


def _reason(missing: Column, unequal: Column | None = None) -> Column:
    """First failing reason of a parsed payload, null when usable.

    ``from_json`` gives null for an empty body, but stops after the first value and also flags
    valid JSON that has a field of another type.  So whether the whole body is one JSON value is
    tested apart: put into an array with one more element, it must make an array of two.
    """
    doc = F.col("doc")
    elements = F.json_array_length(F.concat(F.lit("["), F.col("body"), F.lit(",0]")))
    r = (
        F.when(F.coalesce(F.col("status") != 200, F.lit(True)), F.lit("http_status"))
        .when(doc.isNull() | F.coalesce(elements != 2, F.lit(True)), F.lit("malformed_json"))
        .when(missing, F.lit("missing_data"))
    )
    if unequal is not None:
        r = r.when(unequal, F.lit("unequal_arrays"))
    return r


# ---------------------------------------------------------------------------------------
# Company facts
# ---------------------------------------------------------------------------------------

def parse_fact_payloads(payloads: DataFrame) -> DataFrame:
    """Fact payloads with ``doc`` and ``reason`` (null when usable).

    ``doc.facts.us-gaap`` maps each concept to its raw JSON text; :func:`fact_observations`
    parses the concepts.
    """
    parsed = _parse(payloads, FACTS_OUTLINE_DDL)
    return parsed.withColumn("reason", _reason(F.col("doc.facts.`us-gaap`").isNull()))


def fact_observations(parsed: DataFrame, carry: list[str] | None = None, spread: bool = False) -> DataFrame:
    """Usable parsed fact payloads -> one row per concept and observation of its first unit.

    Output: the ``carry`` columns (default ``fetch_id, ticker``), ``concept_pos`` and
    ``obs_pos`` (document positions), ``finType``, ``label``, ``description``, ``o`` (the
    observation struct) and ``has_start`` (whether any observation of that unit has a
    start, which decides whether ``monthWindow`` is defined at all).

    With ``spread``, concept rows are redistributed over the cluster before each concept
    is parsed, so one very large document (a heavy filer's) is decoded by many tasks.
    """
    carry = carry or ["fetch_id", "ticker"]
    concepts = parsed.where(F.col("reason").isNull()).select(
        *carry, F.posexplode(F.col("doc.facts.`us-gaap`")).alias("concept_pos", "finType", "raw"))
    if spread:
        concepts = spread_payloads(concepts)
    c = concepts.select(*carry, "concept_pos", "finType", F.from_json("raw", CONCEPT_DDL).alias("c"))
    units = c.select(
        *carry, "concept_pos", "finType",
        F.col("c.label").alias("label"), F.col("c.description").alias("description"),
        F.get(F.map_values(F.col("c.units")), 0).alias("obs"),
    ).withColumn("has_start", F.exists("obs", lambda o: o["start"].isNotNull()))
    return units.select(
        *carry, "concept_pos", "finType", "label", "description", "has_start",
        F.posexplode("obs").alias("obs_pos", "o"),
    )


def company_facts_rows(parsed: DataFrame, carry: list[str] | None = None,
                       keep_positions: bool = False, spread: bool = False) -> DataFrame:
    """Usable parsed fact payloads -> company-facts rows (see :func:`decode_company_facts`)."""
    carry = carry or ["fetch_id", "ticker"]
    obs = fact_observations(parsed, carry, spread)
    o = F.col("o")
    cols = [
        *[F.col(c) for c in carry],
        F.col("finType"), F.col("label"), F.col("description"),
        o["start"].alias("start"), o["end"].alias("end"), o["val"].alias("val"),
        o["accn"].alias("accessionNumber"), o["fp"].alias("fp"), o["form"].alias("form"),
        o["filed"].alias("filed"),
        F.when(F.col("has_start"), month_window(o["start"], o["end"])).alias("monthWindow"),
        date_key(o["end"], o["start"]).alias("yearMonthDay"),
    ]
    if keep_positions:
        cols += [F.col("concept_pos"), F.col("obs_pos")]
    return obs.select(*cols)


def decode_company_facts(fact_payloads: DataFrame) -> DataFrame:
    """Company-facts payloads -> one row per ``us-gaap`` concept and observation.

    Only each concept's first unit (document order) counts; other units, the ``dei``
    section and concepts without units give nothing.  ``monthWindow`` is the number of
    whole 30-day blocks in the period, null when no observation of the unit has a start;
    ``yearMonthDay`` is ``end`` as ``yyyyMMdd``, else ``start``, else null.

    Columns: fetch_id, ticker, finType, label, description, start, end, val,
    accessionNumber, fp, form, filed, monthWindow, yearMonthDay.
    """
    return company_facts_rows(parse_fact_payloads(fact_payloads))


def first_unit_mix(fact_payloads: DataFrame) -> DataFrame:
    """Per concept, the units listed first across usable payloads, to flag unit mix-ups.

    Facts decoding keeps only each concept's first unit, so a concept whose first unit
    is ``shares`` in one company's document and ``USD`` in another's yields values in
    different units under one name.  One row per ``us-gaap`` concept with at least one
    unit: the sorted distinct first units, how many payloads and tickers list it, and
    ``mixed`` when more than one unit comes first.

    Columns: finType, first_units, n_payloads, n_tickers, mixed.
    """
    parsed = parse_fact_payloads(fact_payloads).where(F.col("reason").isNull())
    concepts = parsed.select("fetch_id", "ticker", F.explode(F.col("doc.facts.`us-gaap`")).alias("finType", "raw"))
    units = concepts.select("fetch_id", "ticker", "finType",
                            F.get(F.map_keys(F.from_json("raw", "units map<string, string>")["units"]), 0)
                            .alias("unit")).where(F.col("unit").isNotNull())
    g = units.groupBy("finType").agg(
        F.array_sort(F.collect_set("unit")).alias("first_units"),
        F.count_distinct("fetch_id").alias("n_payloads"), F.count_distinct("ticker").alias("n_tickers"))
    return g.withColumn("mixed", F.size("first_units") > 1)


def decode_company_facts_narrow(fact_payloads: DataFrame) -> DataFrame:
    """The narrow fact layout: fiscal year, frame, parsed dates and a ``yyMM`` key, no labels.

    Columns: ticker, finType, val, accn, fy, fp, form, filed, frame, endFormat, time,
    startFormat, monthWindow.
    """
    obs = fact_observations(parse_fact_payloads(fact_payloads))
    o = F.col("o")
    end_date = iso_to_date(o["end"])
    return obs.select(
        "ticker", "finType", o["val"].alias("val"), o["accn"].alias("accn"), o["fy"].alias("fy"),
        o["fp"].alias("fp"), o["form"].alias("form"), o["filed"].alias("filed"), o["frame"].alias("frame"),
        end_date.alias("endFormat"),
        F.date_format(end_date, "yyMM").alias("time"),
        iso_to_date(o["start"]).alias("startFormat"),
        F.when(F.col("has_start"), month_window(o["start"], o["end"])).alias("monthWindow"),
    )


# ---------------------------------------------------------------------------------------
# Filings (submissions)
# ---------------------------------------------------------------------------------------

def parse_submission_payloads(payloads: DataFrame) -> DataFrame:
    """Submission payloads with ``doc`` and ``reason`` (all 14 arrays present, equal length)."""
    parsed = _parse(payloads, SUBMISSIONS_DOC_DDL)
    recent = F.col("doc.filings.recent")
    arrays = [recent[n] for n, _ in FILING_ARRAYS]
    missing = recent.isNull()
    for a in arrays:
        missing = missing | a.isNull()
    n0 = F.size(arrays[0])
    unequal = F.lit(False)
    for a in arrays[1:]:
        unequal = unequal | (F.size(a) != n0)
    return parsed.withColumn("reason", _reason(missing, unequal))


def filings_rows(parsed: DataFrame, carry: list[str] | None = None, keep_positions: bool = False,
                 cik_column: str = "cik") -> DataFrame:
    """Usable parsed submission payloads -> filing rows (see :func:`decode_filings`)."""
    carry = carry or ["fetch_id"]
    recent = F.col("doc.filings.recent")
    zipped = F.arrays_zip(*[recent[n].alias(n) for n, _ in FILING_ARRAYS])
    rows = parsed.where(F.col("reason").isNull()).select(
        *carry, F.col("ticker").alias("_ticker"), cik10(F.col(cik_column)).alias("_cik10D"),
        F.posexplode(zipped).alias("pos", "f"),
    )
    f = F.col("f")
    cols = [
        *[F.col(c) for c in carry],
        *[f[n].alias(n) for n, _ in FILING_ARRAYS],
        filing_url(F.col("_cik10D"), f["accessionNumber"], f["primaryDocument"]).alias("fileURL"),
        date_key(f["reportDate"], f["filingDate"]).alias("yearMonthDay"),
        F.col("_ticker").alias("ticker"),
    ]
    if keep_positions:
        cols.append(F.col("pos"))
    return rows.select(*cols)


def decode_filings(submission_payloads: DataFrame) -> DataFrame:
    """Submission payloads -> one row per recent filing, with document link and date key.

    ``fileURL`` is built from the payload's company id padded to 10 digits;
    ``yearMonthDay`` is ``reportDate`` as ``yyyyMMdd`` if valid, else ``filingDate``.

    Columns: fetch_id, the 14 filing fields, fileURL, yearMonthDay, ticker.
    """
    return filings_rows(parse_submission_payloads(submission_payloads))


# ---------------------------------------------------------------------------------------
# Price charts
# ---------------------------------------------------------------------------------------

def parse_chart_payloads(payloads: DataFrame) -> DataFrame:
    """Chart payloads with ``doc`` and ``reason`` (non-empty result, equal-length arrays)."""
    parsed = _parse(payloads, CHART_DOC_DDL)
    result = F.col("doc.chart.result")
    first = F.get(result, 0)
    ts = first["timestamp"]
    adj = F.get(first["indicators"]["adjclose"], 0)["adjclose"]
    missing = result.isNull() | (F.size(result) == 0) | ts.isNull() | adj.isNull()
    parsed = parsed.withColumn("_ts", ts).withColumn("_adj", adj)
    return parsed.withColumn("reason", _reason(missing, F.size(ts) != F.size(adj)))


def clean_price(c: Column | str) -> Column:
    """NaN -> null, so that ``avg`` skips it like a missing price."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def chart_bars(parsed: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Usable parsed charts -> one row per bar: carry columns, adjClose, yearMonthDay."""
    carry = carry or ["fetch_id", "ticker"]
    bars = parsed.where(F.col("reason").isNull()).select(
        *carry, F.inline(F.arrays_zip(F.col("_ts").alias("ts"), F.col("_adj").alias("adjClose")))
    )
    return bars.select(*carry, "adjClose",
                       F.date_format(epoch_to_date(F.col("ts")), "yyyyMMdd").alias("yearMonthDay"))


def with_period_means(bars: DataFrame, group: str | list[str]) -> DataFrame:
    """Add ``quarter_meanADJclose`` and ``month_meanADJclose`` over each group's bars.

    Means ignore null and NaN closes and include later days of the period.  The month
    window's key extends the quarter window's key, so both run after one exchange.
    """
    group = [group] if isinstance(group, str) else list(group)
    d = date_key_to_date("yearMonthDay")
    tmp = bars.withColumn("_y", F.year(d)).withColumn("_q", F.quarter(d)).withColumn("_m", F.month(d)) \
        .withColumn("_p", clean_price("adjClose"))
    wq = Window.partitionBy(*group, "_y", "_q")
    wm = Window.partitionBy(*group, "_y", "_q", "_m")
    return (tmp.withColumn("quarter_meanADJclose", F.avg("_p").over(wq))
               .withColumn("month_meanADJclose", F.avg("_p").over(wm))
               .drop("_y", "_q", "_m", "_p"))


def decode_stock_prices(chart_payloads: DataFrame) -> DataFrame:
    """Chart payloads -> one row per daily bar with the calendar quarter and month means.

    ``yearMonthDay`` is the UTC date of the bar's timestamp; means are per payload.

    Columns: fetch_id, adjClose, ticker, quarter_meanADJclose, month_meanADJclose,
    yearMonthDay.
    """
    bars = chart_bars(parse_chart_payloads(chart_payloads))
    return with_period_means(bars, "fetch_id").select(
        "fetch_id", "adjClose", "ticker", "quarter_meanADJclose", "month_meanADJclose", "yearMonthDay")


# ---------------------------------------------------------------------------------------
# Rejects
# ---------------------------------------------------------------------------------------

def classify_payloads(fact_payloads: DataFrame, submission_payloads: DataFrame,
                      chart_payloads: DataFrame) -> DataFrame:
    """Every payload row of the three feeds with its ``source`` and ``reason`` (null = usable).

    Columns: source, fetch_id, ticker, status, fetched_at, reason.
    """
    parts = [
        ("facts", parse_fact_payloads(fact_payloads)),
        ("submissions", parse_submission_payloads(submission_payloads)),
        ("chart", parse_chart_payloads(chart_payloads)),
    ]
    out = None
    for name, parsed in parts:
        part = parsed.select(F.lit(name).alias("source"), "fetch_id", "ticker", "status", "fetched_at", "reason")
        out = part if out is None else out.unionByName(part)
    return out


def payload_rejects(fact_payloads: DataFrame, submission_payloads: DataFrame,
                    chart_payloads: DataFrame) -> DataFrame:
    """Payloads that the decoders cannot use, with the first reason each fails.

    Columns: source, fetch_id, ticker, status, reason.
    """
    c = classify_payloads(fact_payloads, submission_payloads, chart_payloads)
    return c.where(F.col("reason").isNotNull()).select("source", "fetch_id", "ticker", "status", "reason")


def payload_quality_report(fact_payloads: DataFrame, submission_payloads: DataFrame,
                           chart_payloads: DataFrame) -> DataFrame:
    """Per source and outcome (``ok`` or a reject reason): payload count and ticker count."""
    c = classify_payloads(fact_payloads, submission_payloads, chart_payloads)
    return (c.withColumn("outcome", F.coalesce("reason", F.lit("ok")))
             .groupBy("source", "outcome")
             .agg(F.count(F.lit(1)).alias("n_payloads"), F.count_distinct("ticker").alias("n_tickers")))


def payload_freshness(fact_payloads: DataFrame, submission_payloads: DataFrame,
                      chart_payloads: DataFrame) -> DataFrame:
    """Per feed and ticker: fetch counts, the latest fetch and the latest usable fetch.

    ``days_since_usable`` is the number of days from the ticker's latest usable fetch to
    the feed's latest fetch of any ticker (null when the ticker never had a usable
    payload), so the result does not depend on when the job runs.

    Columns: source, ticker, n_fetches, n_usable, last_fetched, last_usable,
    days_since_usable.
    """
    c = classify_payloads(fact_payloads, submission_payloads, chart_payloads)
    per = c.groupBy("source", "ticker").agg(
        F.count(F.lit(1)).alias("n_fetches"), F.count(F.when(F.col("reason").isNull(), 1)).alias("n_usable"),
        F.max("fetched_at").alias("last_fetched"),
        F.max(F.when(F.col("reason").isNull(), F.col("fetched_at"))).alias("last_usable"))
    feed = c.groupBy("source").agg(F.max("fetched_at").alias("_feed_last"))
    return per.join(feed, "source").select(
        "source", "ticker", "n_fetches", "n_usable", "last_fetched", "last_usable",
        F.datediff(F.to_date("_feed_last"), F.to_date("last_usable")).alias("days_since_usable"))


def latest_usable(parsed: DataFrame) -> DataFrame:
    """``(ticker, fetch_id)`` of each ticker's latest usable payload.

    Latest means greatest ``fetched_at``, then greatest ``fetch_id``.  A grouped
    ``max_by`` keeps only one small row per ticker, and partial aggregation runs before
    the shuffle, so a ticker fetched many times does not concentrate in one task.
    """
    return (parsed.where(F.col("reason").isNull())
                  .groupBy("ticker")
                  .agg(F.max_by("fetch_id", F.struct("fetched_at", "fetch_id")).alias("fetch_id")))
