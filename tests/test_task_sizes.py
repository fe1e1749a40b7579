"""Tasks get more numerous with the rows, not larger."""

import datetime
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from finlake import lake as lake_module
from finlake.lake import Lake
from finlake.operators import upserts
from finlake.operators.prices import price_forward_fill
from finlake.sources.payloads import parse_chart_payloads, parse_fact_payloads
from finlake.streaming import feeds
from tests.payload_samples import CHART_BODY, FACTS_BODY

PRICES = "adjClose double, ticker string, quarter_meanADJclose double, month_meanADJclose double, yearMonthDay string"


def daily(spark, n, ticker="A"):
    first = datetime.date(2020, 1, 1)
    return spark.createDataFrame([(float(i), ticker, None, None, f"{first + datetime.timedelta(i):%Y%m%d}") for i in range(n)], PRICES)


@pytest.fixture()
def small_tasks(monkeypatch):
    monkeypatch.setattr(lake_module, "ROWS_PER_TASK", 20)


def test_large_tables_are_written_in_more_ranges(spark, tmp_root, small_tasks):
    assert Lake(spark, tmp_root)._spread_by_ticker(daily(spark, 600), "stock_prices").rdd.getNumPartitions() > 20


def test_merges_compare_keys_in_more_tasks(spark, small_tasks):
    merged = upserts.merge_rows(daily(spark, 600), daily(spark, 400), ["ticker", "yearMonthDay"])
    assert re.search(r"hashpartitioning\(_key#\d+, 50\)", merged._jdf.queryExecution().executedPlan().toString())
    assert merged.count() == 600


def test_many_touched_tickers_do_not_move_stored_rows(spark, monkeypatch):
    monkeypatch.setattr(upserts, "LISTED_TICKERS", 1)
    stored = daily(spark, 5).union(daily(spark, 5, "B")).union(daily(spark, 5, "C"))
    touched = upserts.touched_partitions(stored, daily(spark, 1).union(daily(spark, 1, "C")))
    assert {r.ticker for r in touched.collect()} == {"A", "C"}
    assert "SortMergeJoin" not in touched._jdf.queryExecution().executedPlan().toString()


def test_payloads_of_one_file_are_parsed_by_several_tasks(spark, tmp_root):
    rows = [(i, "A", datetime.datetime(2026, 12, 1), 0, 0, "1d", 200, CHART_BODY) for i in range(40)]
    spark.createDataFrame(rows, feeds.CHART_PAYLOAD_DDL).coalesce(1).write.parquet(f"{tmp_root}/in")
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    try:
        parsed = feeds._parsed(parse_chart_payloads, spark.read.parquet(f"{tmp_root}/in"), ["_ts", "_adj"])
    finally:
        spark.conf.unset(key)
    assert parsed.count() == 40 and len(parsed.inputFiles()) > 1


def test_filled_prices_are_made_in_more_tasks(spark, small_tasks):
    filled = price_forward_fill(daily(spark, 600).select("adjClose", "ticker", "yearMonthDay"))
    assert filled.rdd.getNumPartitions() >= 30


def test_weekend_price_is_carried_to_monday(spark):
    rows = [(1.0, "A", "20240105"), (2.0, "A", "20240106"), (3.0, "A", "20240109")]  # Friday, Saturday, Tuesday
    filled = price_forward_fill(spark.createDataFrame(rows, "adjClose double, ticker string, yearMonthDay string"))
    assert sorted(tuple(r) for r in filled.collect()) == [
        ("A", "20240105", 1.0, False, "20240105"), ("A", "20240108", 2.0, True, "20240106"), ("A", "20240109", 3.0, False, "20240109")]


def test_streamed_tables_have_few_partitions(spark, tmp_root):
    lake = Lake(spark, tmp_root)
    bars = spark.range(300).selectExpr("concat('T', id) ticker", "'20240105' yearMonthDay", "1.0D adjClose", "id fetch_id",
                                       "timestamp_ntz'2026-12-01' fetched_at")
    for _ in range(2):  # the second time the rows are merged into the stored ones
        assert upserts.upsert_newest(lake, "stream_prices", bars, ["ticker", "yearMonthDay"], ["fetched_at", "fetch_id"]).count() == 300
    folders = {f.rsplit("/", 2)[1] for f in lake.read("stream_prices").inputFiles()}
    assert len(folders) <= upserts.BUCKETS and lake.read("stream_prices").count() == 300


def test_parsed_documents_are_stored_in_small_row_groups(spark):
    rows = spark.range(100).selectExpr("id as fetch_id", "'A' as ticker", "'1' as cik", "timestamp_ntz'2024-01-01 00:00:00' as fetched_at", "200 as status")
    stored = feeds._parsed(parse_fact_payloads, rows.withColumn("body", F.lit(FACTS_BODY)), ["doc"])
    files = [pq.ParquetFile(f.removeprefix("file://")).metadata for f in stored.inputFiles()]
    groups = [m.row_group(i).num_rows for m in files for i in range(m.num_row_groups)]
    assert sum(groups) == 100 and max(groups) <= lake_module.DOCUMENTS_PER_GROUP
