"""Incremental loads from downloaded payloads into a :class:`~finlake.lake.Lake`.

A load decides what is still to do from the lake itself (tickers with no stored filings,
tickers with filings but no prices), fixes that decision with a reliable checkpoint
before its first write, parses only the payloads of pending tickers (a semi join placed
before ``from_json``), and checkpoints the parsed payloads once so that the choice of each
ticker's latest usable payload, the decoded rows and the quarantined rejects all read
the same parse.  Writes go by ticker partition: facts first, filings last, so a load that
stops midway leaves tickers that a rerun (or :func:`resume_interrupted_load`) repairs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finlake.functions.dates import date_key_to_date
from finlake.functions.ids import cik10, pad_cik
from finlake.lake import Lake, checkpoint, checkpoint_documents, tasks_for
from finlake.operators.joins import filing_spans
from finlake.operators.upserts import touched_partitions, upsert_together
from finlake.schemas import KEYS, conform
from finlake.sources.directory import index_constituents, ticker_directory
from finlake.sources.payloads import (
    chart_bars,
    company_facts_rows,
    filings_rows,
    latest_usable,
    parse_chart_payloads,
    parse_fact_payloads,
    parse_submission_payloads,
    with_period_means,
)

REJECTS_TABLE = "payload_rejects"


def _spread_facts_rows(parsed: DataFrame) -> DataFrame:
    """Fact rows of checkpointed payloads, with concepts spread over the cluster."""
    return company_facts_rows(parsed, spread=True)


@dataclass
class Feeds:
    """The downloaded payload tables."""

    fact_payloads: DataFrame
    submission_payloads: DataFrame
    chart_payloads: DataFrame


def _requested(constituents: DataFrame, tickers) -> DataFrame:
    """Distinct constituent symbols, limited to ``tickers`` (a list or a ``ticker`` frame)."""
    sym = constituents.select(F.col("Symbol").alias("ticker")).where(F.col("ticker").isNotNull()).distinct()
    if tickers is None:
        return sym
    if isinstance(tickers, DataFrame):
        return sym.join(tickers.select("ticker").distinct(), "ticker", "left_semi")
    return sym.where(F.col("ticker").isin(list(tickers)))


def _quarantine(lake: Lake, source: str, parsed: DataFrame) -> None:
    rejects = parsed.where(F.col("reason").isNotNull()).select(
        F.lit(source).alias("source"), "fetch_id", "ticker", "status", "reason")
    lake.append_new(rejects, REJECTS_TABLE, ["source", "fetch_id"])


def _parsed_pending(parse, payloads: DataFrame, pending: DataFrame, keep: list[str]) -> DataFrame:
    """Parse the payloads of pending tickers once and checkpoint the parse."""
    subset = payloads.join(pending.select("ticker"), "ticker", "left_semi")
    return checkpoint_documents(parse(subset).select("fetch_id", "ticker", "fetched_at", "status", "reason", *keep))


def _rows_of_latest(parsed: DataFrame, decode, chosen: DataFrame | None = None) -> DataFrame:
    chosen = latest_usable(parsed) if chosen is None else chosen
    return decode(parsed.join(chosen.select("fetch_id"), "fetch_id", "left_semi"))


def _rows_to_load(fp: DataFrame, sp: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Tickers with both payloads usable, and the facts and filings of their latest ones.

    The rows are stored, so counting and writing them decodes each payload once.
    """
    chosen = checkpoint(latest_usable(fp).withColumnRenamed("fetch_id", "f_id").join(
        latest_usable(sp).withColumnRenamed("fetch_id", "s_id"), "ticker"))
    facts = _rows_of_latest(fp, _spread_facts_rows, chosen.select(F.col("f_id").alias("fetch_id")))
    filings = _rows_of_latest(sp, filings_rows, chosen.select(F.col("s_id").alias("fetch_id")))
    return chosen, checkpoint(facts), checkpoint(filings)


def load_dimensions(lake: Lake, directory: DataFrame, pages: DataFrame) -> DataFrame:
    """Rebuild the ticker directory (``ticker_sec``) and constituents (``spy500``) tables.

    Both are replaced, each written as one file.  Returns the new ticker directory.
    """
    lake.write_compact(ticker_directory(directory).drop("entry_key"), "ticker_sec", 1)
    lake.write_compact(index_constituents(pages).drop("page_id"), "spy500", 1)
    return lake.read("ticker_sec")


def load_filings_and_facts(lake: Lake, constituents: DataFrame, feeds: Feeds, tickers=None) -> DataFrame:
    """Load facts and filings of requested constituents that have no stored filings yet.

    ``tickers``: ``None`` for every constituent, a list, or a DataFrame with a ``ticker``
    column (exact match).  For each pending ticker the latest usable fact and submission
    payloads (greatest ``fetched_at``, then ``fetch_id``) are decoded; their facts
    replace the ticker's stored facts and their filings are appended.  A ticker without
    both usable payloads is ``rejected`` and nothing of it is written.

    Returns one row per requested ticker: ticker, outcome (``skipped``, ``rejected``,
    ``loaded``), facts_added, filings_added.
    """
    requested = _requested(constituents, tickers)
    stored = lake.read_or_empty("SEC_filings").select("ticker").distinct().withColumn("_stored", F.lit(True))
    state = checkpoint(requested.join(stored, "ticker", "left"))
    pending = state.where(F.col("_stored").isNull()).select("ticker")

    fp = _parsed_pending(parse_fact_payloads, feeds.fact_payloads, pending, ["doc"])
    sp = _parsed_pending(parse_submission_payloads, feeds.submission_payloads, pending, ["doc", "cik"])
    chosen, facts_new, filings_new = _rows_to_load(fp, sp)

    counts_f = facts_new.groupBy("ticker").agg(F.count(F.lit(1)).alias("facts_added"))
    counts_s = filings_new.groupBy("ticker").agg(F.count(F.lit(1)).alias("filings_added"))
    report = checkpoint(
        state.join(chosen.select("ticker", F.lit(True).alias("_usable")), "ticker", "left")
        .join(counts_f, "ticker", "left").join(counts_s, "ticker", "left")
        .select(
            "ticker",
            F.when(F.col("_stored"), F.lit("skipped")).when(F.col("_usable"), F.lit("loaded"))
            .otherwise(F.lit("rejected")).alias("outcome"),
            F.when(F.col("_stored").isNull() & F.col("_usable"), F.coalesce("facts_added", F.lit(0)))
            .otherwise(F.lit(0)).cast("bigint").alias("facts_added"),
            F.when(F.col("_stored").isNull() & F.col("_usable"), F.coalesce("filings_added", F.lit(0)))
            .otherwise(F.lit(0)).cast("bigint").alias("filings_added"),
        ))

    _quarantine(lake, "facts", fp)
    _quarantine(lake, "submissions", sp)
    if lake.exists("company_facts"):
        lake.replace_partitions(facts_new.drop("fetch_id"), "company_facts", chosen)
    else:
        lake.write_partitioned(facts_new.drop("fetch_id"), "company_facts", mode="overwrite")
    lake.write_partitioned(filings_new.drop("fetch_id"), "SEC_filings", mode="append")
    return report


def _bars_in_span(parsed: DataFrame, spans: DataFrame, chosen: DataFrame | None = None) -> DataFrame:
    """Bars of each ticker's latest usable chart inside its filing span, with means."""
    bars = _rows_of_latest(parsed, lambda p: chart_bars(p, ["ticker"]), chosen)
    d = date_key_to_date("yearMonthDay")
    kept = bars.join(spans, "ticker").where((d >= F.col("lo")) & (d <= F.col("hi"))).drop("lo", "hi")
    return conform(with_period_means(kept, "ticker"), "stock_prices")


def load_prices(lake: Lake, chart_payloads: DataFrame) -> DataFrame:
    """Load daily prices of tickers that have stored filings but no stored prices.

    Bars of each pending ticker's latest usable chart are kept inside the ticker's span
    of valid filing date keys (both ends included); quarter and month means are taken
    over the kept bars.  Tickers without a usable chart are left out.  Returns the
    appended rows.
    """
    filings = lake.read_or_empty("SEC_filings")
    stored = lake.read_or_empty("stock_prices").select("ticker").distinct()
    spans = checkpoint(filing_spans(filings).join(stored, "ticker", "left_anti"))
    cp = _parsed_pending(parse_chart_payloads, chart_payloads, spans, ["_ts", "_adj"])
    new = checkpoint(_bars_in_span(cp, spans))
    _quarantine(lake, "chart", cp)
    lake.write_partitioned(new, "stock_prices", mode="append")
    return new


def _constituents_of(lake: Lake, pages: DataFrame) -> DataFrame:
    return lake.read("spy500") if lake.exists("spy500") else index_constituents(pages).drop("page_id")


def _with_bars(report: DataFrame, bars: DataFrame) -> DataFrame:
    counts = bars.groupBy("ticker").agg(F.count(F.lit(1)).alias("bars_added"))
    return report.join(counts, "ticker", "left").select(
        "ticker", "outcome", "facts_added", "filings_added",
        F.coalesce("bars_added", F.lit(0)).cast("bigint").alias("bars_added"))


def _load_requested(lake: Lake, wanted: DataFrame, directory: DataFrame, pages: DataFrame, feeds: Feeds) -> DataFrame:
    """Load what the request rows ``wanted`` ask for; one row for each requested constituent."""
    if not wanted.where(~F.col("dims_loaded")).isEmpty():
        load_dimensions(lake, directory, pages)
    report = load_filings_and_facts(lake, _constituents_of(lake, pages), feeds, wanted.select("ticker"))
    return _with_bars(report, load_prices(lake, feeds.chart_payloads))


def load_tickers(lake: Lake, requests: DataFrame, list_id: int, directory: DataFrame, pages: DataFrame,
                 feeds: Feeds) -> DataFrame:
    """Run one request list end to end: dimensions unless marked loaded, facts and filings,
    then prices for every pending ticker.

    Tickers are used exactly as typed.  Returns one row per requested ticker that is a
    constituent symbol: ticker, outcome, facts_added, filings_added, bars_added.
    """
    return _load_requested(lake, requests.where(F.col("list_id") == F.lit(list_id)), directory, pages, feeds)


def run_load_requests(lake: Lake, requests: DataFrame, directory: DataFrame, pages: DataFrame, feeds: Feeds) -> DataFrame:
    """Work off the requests of all lists in one load, and answer each request.

    Dimensions are rebuilt unless every request says they are loaded.  A ticker requested several times is loaded
    once, and all its requests get the same answer.  A ticker that is no constituent symbol exactly as typed is
    ``unknown`` and adds nothing.

    Returns one row for each request: request_id, list_id, ticker, outcome (``loaded``, ``skipped``, ``rejected``,
    ``unknown``), facts_added, filings_added, bars_added.
    """
    answers = _load_requested(lake, requests, directory, pages, feeds)
    return requests.select("request_id", "list_id", "ticker").join(answers, "ticker", "left").select(
        "request_id", "list_id", "ticker", F.coalesce("outcome", F.lit("unknown")).alias("outcome"),
        *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("facts_added", "filings_added", "bars_added")])


def load_all(lake: Lake, directory: DataFrame, pages: DataFrame, feeds: Feeds) -> DataFrame:
    """Rebuild dimensions, then load facts, filings and prices for every constituent."""
    load_dimensions(lake, directory, pages)
    report = load_filings_and_facts(lake, lake.read("spy500"), feeds, None)
    bars = load_prices(lake, feeds.chart_payloads)
    return _with_bars(report, bars)


def load_one_ticker(lake: Lake, ticker: str, directory: DataFrame, feeds: Feeds, cik: str | None = None) -> DataFrame:
    """Append one ticker's facts, filings and prices without checking what is stored.

    The company id is ``cik`` (a leading ``CIK`` is removed) or else the smallest
    directory id of the ticker; without one nothing is written.  Filing links use that
    id.  Bars of the latest usable chart are kept inside the ticker's filing span after
    the filings are appended.  Returns one row: ticker, cik10D, facts_added,
    filings_added, bars_added.
    """
    spark = lake.spark
    if cik is not None:
        cik_col = cik10(F.lit(cik))
    else:
        cik_col = directory.where(F.col("ticker") == F.lit(ticker)).select(pad_cik(F.min("cik_str"))).scalar()
    resolved = spark.range(1).select(cik_col.alias("cik10D")).collect()[0]["cik10D"]
    if resolved is None:
        return spark.createDataFrame([(ticker, None, 0, 0, 0)],
                                     "ticker string, cik10D string, facts_added bigint, filings_added bigint, "
                                     "bars_added bigint")
    one = F.col("ticker") == F.lit(ticker)
    fp = checkpoint_documents(parse_fact_payloads(feeds.fact_payloads.where(one)))
    sp = checkpoint_documents(parse_submission_payloads(feeds.submission_payloads.where(one))
                              .withColumn("_cik", F.lit(resolved)))
    facts_new = checkpoint(_rows_of_latest(fp, _spread_facts_rows).drop("fetch_id"))
    filings_new = checkpoint(_rows_of_latest(sp, lambda p: filings_rows(p, cik_column="_cik")).drop("fetch_id"))
    n_facts = facts_new.count()
    n_filings = filings_new.count()
    lake.write_partitioned(facts_new, "company_facts", mode="append")
    lake.write_partitioned(filings_new, "SEC_filings", mode="append")

    spans = checkpoint(filing_spans(lake.read("SEC_filings").where(one)))
    cp = checkpoint_documents(parse_chart_payloads(feeds.chart_payloads.where(one)))
    bars = checkpoint(_bars_in_span(cp, spans))
    n_bars = bars.count()
    lake.write_partitioned(bars, "stock_prices", mode="append")
    return spark.createDataFrame([(ticker, resolved, n_facts, n_filings, n_bars)],
                                 "ticker string, cik10D string, facts_added bigint, filings_added bigint, "
                                 "bars_added bigint")


def resume_interrupted_load(lake: Lake, feeds: Feeds) -> DataFrame:
    """Repair tickers whose facts were stored but whose filings never were.

    A broken ticker with both usable latest payloads is ``repaired``: its facts are
    replaced by the fact payload's rows and the submission payload's filings appended
    last.  Otherwise it is ``unrepaired`` and left as it is.  Other tickers are not
    touched.  Returns ticker, outcome, facts_rows (new rows, or the stored count when
    unrepaired), filings_added.
    """
    facts = lake.read_or_empty("company_facts")
    have_filings = lake.read_or_empty("SEC_filings").select("ticker").distinct()
    broken = checkpoint(facts.groupBy("ticker").agg(F.count(F.lit(1)).alias("_stored_rows"))
                        .join(have_filings, "ticker", "left_anti"))
    fp = _parsed_pending(parse_fact_payloads, feeds.fact_payloads, broken, ["doc"])
    sp = _parsed_pending(parse_submission_payloads, feeds.submission_payloads, broken, ["doc", "cik"])
    chosen, facts_new, filings_new = _rows_to_load(fp, sp)
    counts_f = facts_new.groupBy("ticker").agg(F.count(F.lit(1)).alias("_nf"))
    counts_s = filings_new.groupBy("ticker").agg(F.count(F.lit(1)).alias("_ns"))
    report = checkpoint(
        broken.join(chosen.select("ticker", F.lit(True).alias("_ok")), "ticker", "left")
        .join(counts_f, "ticker", "left").join(counts_s, "ticker", "left")
        .select("ticker",
                F.when(F.col("_ok"), F.lit("repaired")).otherwise(F.lit("unrepaired")).alias("outcome"),
                F.when(F.col("_ok"), F.coalesce("_nf", F.lit(0))).otherwise(F.col("_stored_rows"))
                .cast("bigint").alias("facts_rows"),
                F.when(F.col("_ok"), F.coalesce("_ns", F.lit(0))).otherwise(F.lit(0)).cast("bigint")
                .alias("filings_added")))
    if lake.exists("company_facts"):
        lake.replace_partitions(facts_new.drop("fetch_id"), "company_facts", chosen)
    lake.write_partitioned(filings_new.drop("fetch_id"), "SEC_filings", mode="append")
    return report


# --- keeping stored tickers current ----------------------------------------------------------

def _parsed_feeds(lake: Lake, feeds: Feeds, tickers: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The payloads of ``tickers``, parsed once; unusable ones are set aside in the table of rejects."""
    fp = _parsed_pending(parse_fact_payloads, feeds.fact_payloads, tickers, ["doc"])
    sp = _parsed_pending(parse_submission_payloads, feeds.submission_payloads, tickers, ["doc", "cik"])
    cp = _parsed_pending(parse_chart_payloads, feeds.chart_payloads, tickers, ["_ts", "_adj"])
    for source, parsed in (("facts", fp), ("submissions", sp), ("chart", cp)):
        _quarantine(lake, source, parsed)
    return fp, sp, cp


@dataclass
class _Fresh:
    """Conformed rows of each covered ticker's latest usable payloads, one table for each stored one."""

    facts: DataFrame
    filings: DataFrame
    charts: DataFrame

    @classmethod
    def of(cls, lake: Lake, feeds: Feeds, tickers: DataFrame) -> _Fresh:
        fp, sp, cp = _parsed_feeds(lake, feeds, tickers)
        return cls(checkpoint(conform(_rows_of_latest(fp, _spread_facts_rows), "company_facts")),
                   checkpoint(conform(_rows_of_latest(sp, filings_rows), "SEC_filings")), cp)


def _gains(covered: DataFrame, lake: Lake, updates: dict[str, DataFrame], names: dict[str, str]) -> DataFrame:
    """Per covered ticker and table, how many update rows have a key that was not stored, and that was."""
    report = covered
    for table, rows in updates.items():
        key, name = F.struct(*KEYS[table]).alias("_key"), names[table]  # in structs null equals null
        stored = touched_partitions(lake.read_or_empty(table), rows)
        tasks = tasks_for(stored, rows)
        held = stored.select(key).repartition(tasks, "_key").distinct().withColumn("_held", F.lit(True))
        joined = rows.select("ticker", key).repartition(tasks, "_key").join(held, "_key", "left")
        counts = joined.groupBy("ticker").agg(F.count(F.when(F.col("_held").isNull(), 1)).alias(f"new_{name}"), F.count("_held").alias(f"updated_{name}"))
        report = report.join(counts, "ticker", "left")
    return report.na.fill(0)


def update_stored_tickers(lake: Lake, feeds: Feeds) -> DataFrame:
    """Merge newly fetched filings, facts and prices into the stored tables, for every ticker with stored filings.

    Each ticker's latest usable payloads are merged on the tables' keys; other tickers are not touched, and a
    table keeps a ticker's rows if there is no usable payload for it.  Bars are kept inside the ticker's span of
    filing dates as it is *after* the merge, so prices follow new filings.  If two update rows of any table
    share a key, the job fails before it has changed a stored table.

    Returns one row per covered ticker: ticker, and new_ and updated_ counts for filings, facts and bars.  A
    second run adds nothing new and leaves the same tables.
    """
    covered = checkpoint(lake.read("SEC_filings").select("ticker").distinct())
    fresh = _Fresh.of(lake, feeds, covered)
    filings, key = lake.read("SEC_filings").select("ticker", "accessionNumber", "yearMonthDay"), KEYS["SEC_filings"]
    merged = filings.join(fresh.filings.select(*key), key, "left_anti").unionByName(fresh.filings.select(filings.columns))
    bars = checkpoint(_bars_in_span(fresh.charts, checkpoint(filing_spans(merged))))
    updates = {"company_facts": fresh.facts, "stock_prices": bars, "SEC_filings": fresh.filings}
    names = {"SEC_filings": "filings", "company_facts": "facts", "stock_prices": "bars"}
    report = checkpoint(_gains(covered, lake, updates, names))
    upsert_together(lake, updates)
    return report.select("ticker", *[f"{kind}_{name}" for name in names.values() for kind in ("new", "updated")])


def reload_tickers(lake: Lake, feeds: Feeds, tickers: list[str] | None = None) -> DataFrame:
    """Replace all that is stored for ``tickers`` (``None``: every stored one) by their latest payloads.

    Unlike loads and merges this also removes stale and repeated rows.  A ticker is ``reloaded`` if it has a usable
    fact, submission and chart payload, even one without rows, which then leaves none stored; otherwise it is
    ``kept`` as it is.  Bars are kept inside the ticker's new span of filing dates.  All new rows are stored before
    the first partition is replaced, and a run that stops midway is mended by running it again.

    Returns one row for each listed ticker with stored rows: ticker, outcome, and _before and _after counts of
    facts, filings and bars.
    """
    names = {"company_facts": "facts", "SEC_filings": "filings", "stock_prices": "bars"}
    listed = F.lit(True) if tickers is None else F.col("ticker").isin(list(tickers))
    counts = None
    for table, name in names.items():
        held = lake.read_or_empty(table).where(listed).groupBy("ticker").agg(F.count(F.lit(1)).alias(f"{name}_before"))
        counts = held if counts is None else counts.join(held, "ticker", "full")
    stored = checkpoint(counts.na.fill(0))

    fp, sp, cp = _parsed_feeds(lake, feeds, stored)
    latest = [latest_usable(parsed).select("ticker", "fetch_id") for parsed in (fp, sp, cp)]
    complete = checkpoint(latest[0].select("ticker").join(latest[1], "ticker", "left_semi").join(latest[2], "ticker", "left_semi"))
    f_ids, s_ids, c_ids = (ids.join(complete, "ticker", "left_semi") for ids in latest)
    filings = checkpoint(conform(_rows_of_latest(sp, filings_rows, s_ids), "SEC_filings"))
    fresh = {"company_facts": checkpoint(conform(_rows_of_latest(fp, _spread_facts_rows, f_ids), "company_facts")),
             "stock_prices": checkpoint(_bars_in_span(cp, filing_spans(filings), c_ids)), "SEC_filings": filings}

    report = stored.join(complete.withColumn("_new", F.lit(True)), "ticker", "left")
    for table, rows in fresh.items():
        report = report.join(rows.groupBy("ticker").agg(F.count(F.lit(1)).alias(f"_{names[table]}")), "ticker", "left")
    for table, rows in fresh.items():
        if lake.exists(table):
            lake.replace_partitions(rows, table, complete)
        else:
            lake.write_partitioned(rows, table)
    after = {n: F.when(F.col("_new"), F.coalesce(f"_{n}", F.lit(0))).otherwise(F.col(f"{n}_before")).alias(f"{n}_after") for n in names.values()}
    return report.select("ticker", F.when(F.col("_new"), "reloaded").otherwise("kept").alias("outcome"),
                         *[c for n in names.values() for c in (f"{n}_before", after[n])])


# --- upserts from payloads -----------------------------------------------------------------

def _parsed_once(parse, payloads: DataFrame, keep: list[str]) -> DataFrame:
    """Parse every payload once and checkpoint the parse (choice and rows both read it)."""
    return checkpoint_documents(parse(payloads).select("fetch_id", "ticker", "fetched_at", "status", "reason", *keep))


def latest_filings_updates(submission_payloads: DataFrame) -> DataFrame:
    """Filing rows of each ticker's latest usable submission payload."""
    parsed = _parsed_once(parse_submission_payloads, submission_payloads, ["doc", "cik"])
    return _rows_of_latest(parsed, filings_rows).drop("fetch_id")


def latest_facts_updates(fact_payloads: DataFrame) -> DataFrame:
    """Fact rows of each ticker's latest usable fact payload."""
    parsed = _parsed_once(parse_fact_payloads, fact_payloads, ["doc"])
    return _rows_of_latest(parsed, _spread_facts_rows).drop("fetch_id")


def latest_price_updates(chart_payloads: DataFrame) -> DataFrame:
    """Bars with quarter and month means of each ticker's latest usable chart payload."""
    parsed = _parsed_once(parse_chart_payloads, chart_payloads, ["_ts", "_adj"])
    bars = _rows_of_latest(parsed, lambda p: chart_bars(p, ["ticker"]))
    return conform(with_period_means(bars, "ticker"), "stock_prices")
