"""Keeping stored tables current; all payloads and stored rows are made up."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from finlake.lake import Lake
from finlake.operators.joins import facts_prices_filings
from finlake.operators.upserts import DuplicateKeyError
from finlake.plans.loads import Feeds, reload_tickers, update_stored_tickers
from finlake.schemas import table_ddl
from finlake.streaming.feeds import refresh_stored_tables
from tests.payload_samples import CHART_DDL, FACTS_BODY, FETCH_DDL, SUBMISSIONS_BODY
from tests.test_streaming import write_batch

T0 = dt.datetime(2026, 12, 1, 10, 30)
TABLES = ("SEC_filings", "company_facts", "stock_prices")
OLD, SHARED = "0000001234-20-000009", "0000001234-21-000001"


def chart(days):
    """Bars at 14:30 UTC."""
    seconds = [int(dt.datetime.fromisoformat(f"{d}T14:30+00:00").timestamp()) for d in days]
    closes = [float(k + 1) for k in range(len(days))]
    return json.dumps({"chart": {"result": [{"timestamp": seconds, "indicators": {"adjclose": [{"adjclose": closes}]}}]}})


def stored_lake(spark, root):
    """AAA and BBB have stored rows, one of them twice; a filing of AAA is about to change."""
    lake = Lake(spark, root)

    def rows(name, values):
        columns = [c.strip("`").split("`")[0] for c in table_ddl(name).split(", ")]
        return spark.createDataFrame([tuple(v.get(c) for c in columns) for v in values], table_ddl(name))

    filings = [{"ticker": "AAA", "accessionNumber": a, "yearMonthDay": d, "fileURL": "old"} for a, d in ((OLD, "20210101"), (SHARED, "20210102"))]
    lake.write_partitioned(rows("SEC_filings", [*filings, {"ticker": "BBB", "accessionNumber": "b", "yearMonthDay": "20210105"}] + filings[:1]), "SEC_filings")
    facts = [{"ticker": "AAA", "finType": "Assets", "end": "2021-03-31", "val": 1.0, "accessionNumber": SHARED, "yearMonthDay": "20210331"},
             {"ticker": "AAA", "finType": "Old", "end": "2021-01-04", "val": 2.0, "accessionNumber": OLD, "yearMonthDay": "20210104"}]
    lake.write_partitioned(rows("company_facts", facts), "company_facts")
    prices = [{"ticker": t, "yearMonthDay": "20210104", "adjClose": 50.0} for t in ("AAA", "BBB")]
    lake.write_partitioned(rows("stock_prices", prices), "stock_prices")
    return lake


def payloads(spark, facts=FACTS_BODY, days=("2020-12-31", "2021-01-04", "2021-05-31", "2021-06-01", "2021-06-02")):
    fetched = [(1, "AAA", "1234", T0, 200, "{broken"), (2, "AAA", "1234", T0, 200, facts), (3, "NEW", "9", T0, 200, facts)]
    filings = [(1, "AAA", "1234", T0, 200, SUBMISSIONS_BODY), (2, "NEW", "9", T0, 200, SUBMISSIONS_BODY)]
    charts = [(1, "AAA", T0, 0, 0, "1d", 200, chart(days)), (2, "NEW", T0, 0, 0, "1d", 200, chart(days))]
    return Feeds(spark.createDataFrame(fetched, FETCH_DDL), spark.createDataFrame(filings, FETCH_DDL), spark.createDataFrame(charts, CHART_DDL))


def contents(lake):
    return {t: sorted(map(str, lake.read(t).collect())) for t in TABLES}


def test_update_merges_all_three_tables_and_repeats_cleanly(spark, tmp_root):
    lake = stored_lake(spark, f"{tmp_root}/lake")
    found = {r.ticker: r[1:] for r in update_stored_tickers(lake, payloads(spark)).collect()}
    # Of AAA's five bars the first lies before its filings and the last after them, the new one of 1 June included.
    assert found == {"AAA": (1, 1, 3, 1, 2, 1), "BBB": (0,) * 6}
    after = contents(lake)
    assert sorted((r.ticker, r.accessionNumber, r.fileURL == "old") for r in lake.read("SEC_filings").collect()) == [
        ("AAA", OLD, True), ("AAA", OLD, True), ("AAA", SHARED, False), ("AAA", "0000001234-21-000002", False), ("BBB", "b", False)]
    assert {(r.finType, r.end): r.val for r in lake.read("company_facts").collect()} == {
        ("Assets", "2021-03-31"): 9000, ("Old", "2021-01-04"): 2, ("Revenues", "2021-03-31"): 500, ("Revenues", "2021-04-03"): 7,
        ("SharesFirst", "2021-03-31"): 100}
    assert sorted((r.ticker, r.yearMonthDay, r.adjClose, r.quarter_meanADJclose) for r in lake.read("stock_prices").collect()) == [
        ("AAA", "20210104", 2, 2), ("AAA", "20210531", 3, 3.5), ("AAA", "20210601", 4, 3.5), ("BBB", "20210104", 50, None)]
    again = {r.ticker: r[1:] for r in update_stored_tickers(lake, payloads(spark)).collect()}
    assert again == {"AAA": (0, 2, 0, 4, 0, 3), "BBB": (0,) * 6}
    assert contents(lake) == after
    assert [(r.source, r.fetch_id) for r in lake.read("payload_rejects").collect()] == [("facts", 1)]


@pytest.mark.parametrize("repeated", ["facts", "bars"])
def test_a_repeated_key_in_any_table_changes_none(spark, tmp_root, repeated):
    lake = stored_lake(spark, f"{tmp_root}/lake")
    before = contents(lake)
    twice = json.loads(FACTS_BODY)
    twice["facts"]["us-gaap"]["Assets"]["units"]["USD"] *= 2
    feeds = payloads(spark, facts=json.dumps(twice)) if repeated == "facts" else payloads(spark, days=("2021-01-04", "2021-01-04"))
    with pytest.raises(DuplicateKeyError):
        update_stored_tickers(lake, feeds)
    assert contents(lake) == before


def test_streams_refresh_the_tables_that_the_example_join_reads(spark, tmp_path):
    lake, sources = stored_lake(spark, str(tmp_path / "lake")), {s: str(tmp_path / s) for s in ("facts", "submissions", "chart")}

    def arrive(name, fetch_id, value, days):
        at = T0 + dt.timedelta(days=fetch_id)
        write_batch(spark, sources["facts"], [(fetch_id, "AAA", "1234", at, 200, FACTS_BODY.replace("9000", value))], FETCH_DDL, name)
        write_batch(spark, sources["submissions"], [(fetch_id, "AAA", "1234", at, 200, SUBMISSIONS_BODY)], FETCH_DDL, name)
        write_batch(spark, sources["chart"], [(fetch_id, "AAA", at, 0, 0, "1d", 200, chart(days))], CHART_DDL, name)

    def joined():
        rows = facts_prices_filings(lake.read("company_facts"), lake.read("stock_prices"), lake.read("SEC_filings"))
        return sorted(((r.fintype, r.val, r.adjclose, r.yearMonthDay) for r in rows.collect()), key=str)

    kept = ("Old", 2.0, 50.0, "20210104")  # its filing is stored twice
    assert joined() == [kept, kept]
    arrive("b1", 5, "9005", ["2021-03-31"])
    refresh_stored_tables(spark, sources, lake, str(tmp_path / "progress"))
    fresh = [("Assets", 9005.0, 1.0, "20210331"), ("Revenues", 500.0, 1.0, "20210331"), ("SharesFirst", 100.0, 1.0, "20210331")]
    assert joined() == sorted([kept, kept, *fresh], key=str)
    # An older fetch arrives late: it adds a day, and changes nothing that the newer one holds.
    arrive("b2", 4, "9004", ["2021-03-30", "2021-03-31"])
    refresh_stored_tables(spark, sources, lake, str(tmp_path / "progress"))
    after = contents(lake)
    assert joined() == sorted([kept, kept, *fresh], key=str)
    assert sorted((r.yearMonthDay, r.adjClose, r.month_meanADJclose) for r in lake.read("stock_prices").where(F.col("ticker") == "AAA").collect()) == [
        ("20210104", 50.0, None), ("20210330", 1.0, 1.0), ("20210331", 1.0, 1.0)]
    # All payloads again, from the start: the same tables.
    refresh_stored_tables(spark, sources, lake, str(tmp_path / "from-the-start"))
    assert contents(lake) == after
    assert os.path.isdir(tmp_path / "progress" / "chart")


def test_reload_replaces_all_that_is_stored_and_keeps_incomplete_tickers(spark, tmp_root):
    lake = stored_lake(spark, tmp_root)
    others = [str(r) for t in TABLES for r in lake.read(t).where("ticker = 'BBB'").collect()]
    first = {r.ticker: tuple(r)[1:] for r in reload_tickers(lake, payloads(spark)).collect()}
    # Two filings span 2021-05-03 to 2021-06-01, which holds two of the bars; BBB has no payloads.
    assert first == {"AAA": ("reloaded", 2, 4, 3, 2, 1, 2), "BBB": ("kept", 0, 0, 1, 1, 1, 1)}
    assert [lake.read(t).where("ticker = 'AAA'").count() for t in TABLES] == [2, 4, 2]
    assert {r.fileURL for r in lake.read("SEC_filings").where("ticker = 'AAA'").collect()}.isdisjoint({"old"})
    assert others == [str(r) for t in TABLES for r in lake.read(t).where("ticker = 'BBB'").collect()]
    assert {r.reason for r in lake.read("payload_rejects").collect()} == {"malformed_json"}

    stored = contents(lake)
    again = {r.ticker: tuple(r)[1:] for r in reload_tickers(lake, payloads(spark), ["AAA", "aaa", "NEW"]).collect()}
    assert again == {"AAA": ("reloaded", 4, 4, 2, 2, 2, 2)} and contents(lake) == stored


def test_reload_leaves_nothing_of_payloads_without_rows(spark, tmp_root):
    lake = stored_lake(spark, tmp_root)
    empty = payloads(spark, facts='{"facts": {"us-gaap": {}}}', days=["2020-12-31"])
    assert tuple(reload_tickers(lake, empty, ["AAA"]).first()) == ("AAA", "reloaded", 2, 0, 3, 2, 1, 0)
    assert [lake.read(t).where("ticker = 'AAA'").count() for t in TABLES] == [2, 0, 0]
    assert [lake.read(t).where("ticker = 'BBB'").count() for t in TABLES] == [1, 0, 1]
