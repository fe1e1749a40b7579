"""Streaming upserts and monitors over payload tables that arrive as Parquet files.

Each job reads a folder of payload files with ``readStream`` (new files are new rows),
keeps its progress in a checkpoint location, and processes whatever has arrived
(``availableNow``) or runs continuously.  Upserts run in ``foreachBatch``: every
micro-batch is decoded, reduced to one row per key, and merged into a lake table where
the row from the newest fetch wins, so arrival order does not matter and a batch that is
re-run after a failure leaves the same table.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from finlake.lake import Lake, checkpoint, checkpoint_documents
from finlake.operators.upserts import touched_partitions, upsert, upsert_newest
from finlake.schemas import KEYS
from finlake.sources.payloads import (
    chart_bars,
    company_facts_rows,
    filings_rows,
    parse_chart_payloads,
    parse_fact_payloads,
    parse_submission_payloads,
    spread_payloads,
    with_period_means,
)

FACT_PAYLOAD_DDL = "fetch_id BIGINT, ticker STRING, cik STRING, fetched_at TIMESTAMP_NTZ, status INT, body STRING"
SUBMISSION_PAYLOAD_DDL = FACT_PAYLOAD_DDL
CHART_PAYLOAD_DDL = ("fetch_id BIGINT, ticker STRING, fetched_at TIMESTAMP_NTZ, period1 BIGINT, period2 BIGINT, "
                     "interval STRING, status INT, body STRING")
REJECTS_TABLE = "payload_rejects"


def read_feed(spark: SparkSession, path: str, ddl: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the payload files in ``path``."""
    r = spark.readStream.schema(ddl)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(path)


def _quarantine(lake: Lake, source: str, parsed: DataFrame) -> None:
    rejects = parsed.where(F.col("reason").isNotNull()).select(
        F.lit(source).alias("source"), "fetch_id", "ticker", "status", "reason")
    lake.append_new(rejects, REJECTS_TABLE, ["source", "fetch_id"])


def _parsed(parse, arrived: DataFrame, keep: list[str]) -> DataFrame:
    """A micro-batch, dealt out over the cluster and parsed once; rows and rejects both read the stored parse.

    A file holds many large documents.  Parsed where they were read, and kept in memory, they would all weigh on
    the few tasks that read files.
    """
    return checkpoint_documents(parse(spread_payloads(arrived)).select("fetch_id", "ticker", "fetched_at", "status", "reason", *keep))


def _start(stream: DataFrame, batch_fn, checkpoint_location: str, available_now: bool,
           name: str) -> StreamingQuery:
    w = stream.writeStream.queryName(name).option("checkpointLocation", checkpoint_location).foreachBatch(batch_fn)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def stream_price_bars(spark: SparkSession, source: str, lake: Lake, checkpoint_location: str,
                      available_now: bool = True, max_files_per_trigger: int | None = None,
                      merge_stored: bool = False) -> StreamingQuery:
    """Keep the ``stream_prices`` table current from arriving chart payloads.

    For each ``(ticker, yearMonthDay)`` the bar of the newest fetch (greatest
    ``fetched_at``, then ``fetch_id``) wins.  With ``merge_stored``, the current bars of the tickers in a
    batch are merged into the stored ``stock_prices`` too, with means over all of a ticker's streamed bars.
    """
    def batch(df: DataFrame, _batch_id: int) -> None:
        parsed = _parsed(parse_chart_payloads, df, ["_ts", "_adj"])
        bars = chart_bars(parsed, ["fetch_id", "ticker", "fetched_at"])
        current = upsert_newest(lake, "stream_prices", bars, ["ticker", "yearMonthDay"], ["fetched_at", "fetch_id"])
        if merge_stored:
            tickers = checkpoint(current.select("ticker").distinct())
            streamed = touched_partitions(touched_partitions(lake.read("stream_prices"), current, "bucket"), tickers)
            upsert(lake, "stock_prices", with_period_means(streamed, "ticker"))
        _quarantine(lake, "chart", parsed)

    return _start(read_feed(spark, source, CHART_PAYLOAD_DDL, max_files_per_trigger), batch, checkpoint_location,
                  available_now, "stream_price_bars")


def current_prices(lake: Lake) -> DataFrame:
    """The streamed price table with each ticker's calendar-month mean of its final closes."""
    t = lake.read("stream_prices")
    return with_period_means(t, "ticker").select("ticker", "yearMonthDay", "adjClose", "fetch_id",
                                                  "month_meanADJclose")


def stream_filings_upsert(spark: SparkSession, source: str, lake: Lake, checkpoint_location: str,
                          available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Upsert decoded filings into the stored ``SEC_filings`` on (ticker, accessionNumber).

    The row from the newest payload wins; within one payload the later array position.
    ``stream_filings`` keeps each streamed row with its fetch, which decides that order.
    """
    def batch(df: DataFrame, _batch_id: int) -> None:
        parsed = _parsed(parse_submission_payloads, df, ["doc", "cik"])
        rows = filings_rows(parsed, carry=["fetch_id", "fetched_at"], keep_positions=True)
        current = upsert_newest(lake, "stream_filings", rows, KEYS["SEC_filings"], ["fetched_at", "fetch_id", "pos"])
        upsert(lake, "SEC_filings", current)
        _quarantine(lake, "submissions", parsed)

    return _start(read_feed(spark, source, SUBMISSION_PAYLOAD_DDL, max_files_per_trigger), batch,
                  checkpoint_location, available_now, "stream_filings_upsert")


def stream_facts_upsert(spark: SparkSession, source: str, lake: Lake, checkpoint_location: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Upsert decoded facts into the stored ``company_facts`` on (ticker, finType,
    accessionNumber, start, end), a null start matching a null start.

    The row from the newest payload wins; within one payload the observation latest in
    document order.  ``stream_facts`` keeps each streamed row with its fetch, which
    decides that order.
    """
    def batch(df: DataFrame, _batch_id: int) -> None:
        parsed = _parsed(parse_fact_payloads, df, ["doc"])
        rows = company_facts_rows(parsed, carry=["fetch_id", "ticker", "fetched_at"], keep_positions=True, spread=True)
        current = upsert_newest(lake, "stream_facts", rows, KEYS["company_facts"],
                                ["fetched_at", "fetch_id", "concept_pos", "obs_pos"])
        upsert(lake, "company_facts", current)
        _quarantine(lake, "facts", parsed)

    return _start(read_feed(spark, source, FACT_PAYLOAD_DDL, max_files_per_trigger), batch, checkpoint_location,
                  available_now, "stream_facts_upsert")


def refresh_stored_tables(spark: SparkSession, sources: dict[str, str], lake: Lake, checkpoint_root: str,
                          max_files_per_trigger: int | None = None) -> None:
    """Bring the stored facts, prices and filings up to date with all payloads that have arrived.

    ``sources`` names the folders of the ``facts``, ``chart`` and ``submissions`` feeds.  Each feed keeps its
    progress under ``checkpoint_root``, so a run continues where the last one ended, or stopped, and a replay
    leaves the same tables.  A streamed row replaces all stored rows of its key; the newest fetch wins, in
    whatever order payloads arrive.  Feeds run one after the other, because all of them add to the table of
    rejects; run this on a schedule.
    """
    jobs = {"facts": stream_facts_upsert, "chart": partial(stream_price_bars, merge_stored=True), "submissions": stream_filings_upsert}
    for feed, start in jobs.items():
        query = start(spark, sources[feed], lake, f"{checkpoint_root}/{feed}", max_files_per_trigger=max_files_per_trigger)
        query.awaitTermination()  # raises what made the query fail


def stream_first_seen_filings(spark: SparkSession, source: str, sink: str, checkpoint_location: str,
                              available_now: bool = True,
                              max_files_per_trigger: int | None = None) -> StreamingQuery:
    """First sighting of every filing in the submission feed, and the tickers listing it.

    A streaming aggregation per accession number (no watermark: late rows still count)
    in update mode.  Its state holds one row per filing: the tickers listing it (a
    handful of share classes) and a payload count.  Each micro-batch appends the groups
    it changed, tagged with the batch id, to ``sink``; :func:`first_seen_filings` reads
    the latest version of each group.
    """
    stream = read_feed(spark, source, SUBMISSION_PAYLOAD_DDL, max_files_per_trigger)
    parsed = parse_submission_payloads(stream).where(F.col("reason").isNull())
    recent = F.col("doc.filings.recent")
    # One row per payload and distinct accession number, taken at its first position in
    # the payload: de-duplicating inside each payload row needs no state, so the
    # aggregation below can count payloads instead of keeping a set of their ids.
    listed = parsed.select("fetch_id", "fetched_at", "ticker", recent.alias("r"),
                           F.explode(F.array_distinct(recent["accessionNumber"])).alias("accessionNumber"))
    pos = (F.array_position(F.col("r.accessionNumber"), F.col("accessionNumber")) - 1).cast("int")
    rows = listed.select("accessionNumber", "fetch_id", "fetched_at", "ticker",
                         F.get(F.col("r.form"), pos).alias("form"), F.get(F.col("r.filingDate"), pos).alias("filingDate"))
    agg = rows.groupBy("accessionNumber").agg(
        F.min("fetched_at").alias("first_seen"),
        F.min_by(F.struct("form", "filingDate"), F.struct("fetched_at", "fetch_id")).alias("_first"),
        F.collect_set("ticker").alias("_tickers"),
        F.count(F.lit(1)).alias("n_payloads"),
    )

    def batch(df: DataFrame, batch_id: int) -> None:
        df.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(sink)

    w = (agg.writeStream.queryName("stream_first_seen_filings").outputMode("update")
         .option("checkpointLocation", checkpoint_location).foreachBatch(batch))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def first_seen_filings(spark: SparkSession, sink: str) -> DataFrame:
    """Current first-seen table: the latest emitted version of each accession number."""
    log = spark.read.parquet(sink)
    cur = log.groupBy("accessionNumber").agg(F.max_by(F.struct(*[c for c in log.columns if c != "accessionNumber"]),
                                                      "batch_id").alias("r"))
    return cur.select("accessionNumber", F.col("r.first_seen").alias("first_seen"),
                      F.col("r._first.form").alias("form"), F.col("r._first.filingDate").alias("filingDate"),
                      F.array_sort("r._tickers").alias("tickers"), F.col("r.n_payloads").alias("n_payloads"))


def fetch_outcomes(stream_or_batch: dict[str, DataFrame]) -> DataFrame:
    """Per source and hour of fetch time: fetches, and fetches the decoders reject."""
    parsers = {"facts": parse_fact_payloads, "submissions": parse_submission_payloads, "chart": parse_chart_payloads}
    out = None
    for source, df in stream_or_batch.items():
        part = parsers[source](df).select(F.lit(source).alias("source"), "fetched_at", "reason")
        out = part if out is None else out.unionByName(part)
    g = out.groupBy("source", F.window("fetched_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n_fetches"), F.count("reason").alias("n_failed"))
    return g


def stream_fetch_outcomes_hourly(spark: SparkSession, sources: dict[str, str], sink: str,
                                 checkpoint_location: str, available_now: bool = True,
                                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Hourly fetch and failure counts per feed, rewritten in full to ``sink`` each batch.

    Windows are tumbling and aligned to the hour of the fetch time (recorded in UTC).
    Without a watermark no late row is dropped; the state, and the table, hold one row
    per source and hour, which is small enough to rewrite.
    """
    ddl = {"facts": FACT_PAYLOAD_DDL, "submissions": SUBMISSION_PAYLOAD_DDL, "chart": CHART_PAYLOAD_DDL}
    streams = {s: read_feed(spark, p, ddl[s], max_files_per_trigger) for s, p in sources.items()}
    g = hourly_outcomes_table(fetch_outcomes(streams))

    def batch(df: DataFrame, _batch_id: int) -> None:
        df.write.mode("overwrite").parquet(sink)

    w = (g.writeStream.queryName("stream_fetch_outcomes_hourly").outputMode("complete")
         .option("checkpointLocation", checkpoint_location).foreachBatch(batch))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def hourly_outcomes_table(g: DataFrame) -> DataFrame:
    """Shape windowed counts: source, window_start, n_fetches, n_failed."""
    return g.select("source", F.col("w.start").alias("window_start"), "n_fetches", "n_failed")
