"""Streaming jobs over payload files written by the tests; all payloads are made up,
including the deliberately broken body."""

import datetime as dt
import json
import os

from finlake.lake import Lake
from finlake.streaming import feeds
from tests.payload_samples import CHART_DDL, FACTS_BODY, FETCH_DDL, SUBMISSIONS_BODY

T0 = dt.datetime(2026, 12, 1, 10, 30)


def chart(ts, closes):
    return json.dumps({"chart": {"result": [{"timestamp": ts, "indicators": {"adjclose": [{"adjclose": closes}]}}]}})


def write_batch(spark, path, rows, ddl, name):
    """Write one arriving file ``<path>/<name>.parquet`` (a stream source reads files, not folders)."""
    staging = os.path.join(os.path.dirname(path), "staging-" + os.path.basename(path) + "-" + name)
    spark.createDataFrame(rows, ddl).coalesce(1).write.mode("overwrite").parquet(staging)
    (part,) = [f for f in os.listdir(staging) if f.endswith(".parquet")]
    os.makedirs(path, exist_ok=True)
    os.replace(os.path.join(staging, part), os.path.join(path, name + ".parquet"))


def run(start):
    q = start()
    q.awaitTermination()
    assert q.exception() is None


def test_stream_price_bars_newest_fetch_wins_in_any_order(spark, tmp_path):
    src, ckpt = str(tmp_path / "src"), str(tmp_path / "ckpt")
    lake = Lake(spark, str(tmp_path / "lake"))
    day1, day2 = 1617197400, 1617283800  # 2021-03-31 and 2021-04-01 at 13:30 UTC
    # The newer fetch (id 2) arrives first, the older one (id 1) later.
    write_batch(spark, src, [(2, "AAA", T0 + dt.timedelta(days=1), 0, 0, "1d", 200, chart([day1], [11.0]))],
                CHART_DDL, "b1")
    run(lambda: feeds.stream_price_bars(spark, src, lake, ckpt, max_files_per_trigger=1))
    write_batch(spark, src, [(1, "AAA", T0, 0, 0, "1d", 200, chart([day1, day2], [10.0, 20.0])),
                             (3, "AAA", T0, 0, 0, "1d", 200, "{broken")], CHART_DDL, "b2")
    run(lambda: feeds.stream_price_bars(spark, src, lake, ckpt, max_files_per_trigger=1))
    got = sorted((r.yearMonthDay, r.adjClose, r.fetch_id, r.month_meanADJclose)
                 for r in feeds.current_prices(lake).collect())
    assert got == [("20210331", 11.0, 2, 11.0), ("20210401", 20.0, 1, 20.0)]
    # A restart finds nothing new and leaves the table as it is.
    run(lambda: feeds.stream_price_bars(spark, src, lake, ckpt, max_files_per_trigger=1))
    assert lake.read("stream_prices").count() == 2
    assert [r.reason for r in lake.read("payload_rejects").collect()] == ["malformed_json"]


def test_stream_filings_upsert_and_first_seen(spark, tmp_path):
    src = str(tmp_path / "src")
    lake = Lake(spark, str(tmp_path / "lake"))
    write_batch(spark, src, [(5, "AAA", "1234", T0 + dt.timedelta(hours=3), 200, SUBMISSIONS_BODY)], FETCH_DDL, "b1")
    write_batch(spark, src, [(4, "AAA", "1234", T0, 200, SUBMISSIONS_BODY),
                             (6, "AAA.B", "1234", T0 + dt.timedelta(hours=1), 200, SUBMISSIONS_BODY)],
                FETCH_DDL, "b2")
    run(lambda: feeds.stream_filings_upsert(spark, src, lake, str(tmp_path / "c1"), max_files_per_trigger=1))
    got = sorted((r.ticker, r.accessionNumber, r.fetch_id) for r in lake.read("stream_filings").collect())
    assert got == [("AAA", "0000001234-21-000001", 5), ("AAA", "0000001234-21-000002", 5),
                   ("AAA.B", "0000001234-21-000001", 6), ("AAA.B", "0000001234-21-000002", 6)]
    stored = sorted((r.ticker, r.accessionNumber) for r in lake.read("SEC_filings").collect())
    assert stored == [row[:2] for row in got]

    sink = str(tmp_path / "first_seen")
    run(lambda: feeds.stream_first_seen_filings(spark, src, sink, str(tmp_path / "c2"), max_files_per_trigger=1))
    run(lambda: feeds.stream_first_seen_filings(spark, src, sink, str(tmp_path / "c2"), max_files_per_trigger=1))
    rows = {r.accessionNumber: r for r in feeds.first_seen_filings(spark, sink).collect()}
    r = rows["0000001234-21-000001"]
    assert (r.first_seen, r.form, list(r.tickers), r.n_payloads) == (T0, "10-Q", ["AAA", "AAA.B"], 3)


def test_streamed_facts_reach_the_stored_table(spark, tmp_path):
    src, lake = str(tmp_path / "src"), Lake(spark, str(tmp_path / "lake"))
    for day in (2, 1):  # the older fetch arrives last and changes nothing
        body = FACTS_BODY.replace("9000", str(9000 + day))
        write_batch(spark, src, [(day, "AAA", "1234", T0 + dt.timedelta(days=day), 200, body)], FETCH_DDL, f"b{day}")
        run(lambda: feeds.stream_facts_upsert(spark, src, lake, str(tmp_path / "c")))
        facts = {(r.finType, r.end): r.val for r in lake.read("company_facts").collect()}
        assert len(facts) == lake.read("company_facts").count() == 4
        assert facts["Assets", "2021-03-31"] == 9002


def test_hourly_fetch_outcomes(spark, tmp_path):
    srcs = {}
    for s, ddl, rows in [
        ("facts", FETCH_DDL, [(1, "A", "1", T0, 200, "{}"), (2, "A", "1", T0 + dt.timedelta(minutes=40), 404, "")]),
        ("chart", CHART_DDL, [(1, "A", T0, 0, 0, "1d", 200, chart([1], [1.0]))]),
    ]:
        p = str(tmp_path / s)
        write_batch(spark, p, rows, ddl, "b1")
        srcs[s] = p
    sink = str(tmp_path / "sink")
    run(lambda: feeds.stream_fetch_outcomes_hourly(spark, srcs, sink, str(tmp_path / "c")))
    got = sorted((r.source, str(r.window_start), r.n_fetches, r.n_failed) for r in spark.read.parquet(sink).collect())
    assert got == [("chart", "2026-12-01 10:00:00", 1, 0), ("facts", "2026-12-01 10:00:00", 1, 1),
                   ("facts", "2026-12-01 11:00:00", 1, 1)]
