"""Loads into small lakes built by the tests from made-up payloads and stored rows."""

import datetime as dt

from pyspark.sql import functions as F

from finlake.lake import Lake
from finlake.operators.joins import facts_prices_filings
from finlake.plans import loads
from tests.payload_samples import CHART_BODY, CHART_DDL, FACTS_BODY, FETCH_DDL, SUBMISSIONS_BODY

T0 = dt.datetime(2026, 12, 1)
CONSTITUENT_DDL = ("Symbol string, Security string, GICS_Sector string, GICS_Sub_Industry string, "
                   "Headquarters_Location string, Date_added string, CIK string, Founded string")


def feeds(spark, fact_rows, sub_rows, chart_rows):
    fp = spark.createDataFrame([(i, t, "0000001234", T0 + dt.timedelta(days=d), s, b)
                                for i, (t, d, s, b) in enumerate(fact_rows, 1)], FETCH_DDL)
    sp = spark.createDataFrame([(i, t, "CIK0000001234", T0 + dt.timedelta(days=d), s, b)
                                for i, (t, d, s, b) in enumerate(sub_rows, 1)], FETCH_DDL)
    cp = spark.createDataFrame([(i, t, T0 + dt.timedelta(days=d), 0, 0, "1d", s, b)
                                for i, (t, d, s, b) in enumerate(chart_rows, 1)], CHART_DDL)
    return loads.Feeds(fp, sp, cp)


def constituents(spark, symbols):
    return spark.createDataFrame([(s, s, "Energy", None, None, None, "0000001234", None) for s in symbols],
                                 CONSTITUENT_DDL)


def stored_facts(spark, lake, ticker, n):
    cols = ("finType string, label string, description string, end string, val double, accessionNumber string, "
            "fp string, form string, filed string, start string, monthWindow int, yearMonthDay string, ticker string")
    rows = [("Old", None, None, "2020-03-31", float(i), f"o-{i}", "Q1", "10-Q", "2020-05-01", None, None, "20200331",
             ticker) for i in range(n)]
    lake.write_partitioned(spark.createDataFrame(rows, cols), "company_facts", mode="append")


def test_load_filings_and_facts_then_rerun(spark, tmp_root):
    lake = Lake(spark, tmp_root)
    stored_facts(spark, lake, "BRK", 3)
    f = feeds(spark,
              # NEW: an older good payload and a newer truncated one; BRK good; REJ has no submissions.
              [("NEW", 0, 200, FACTS_BODY), ("NEW", 5, 200, FACTS_BODY[:50]), ("BRK", 0, 200, FACTS_BODY),
               ("REJ", 0, 200, FACTS_BODY)],
              [("NEW", 0, 200, SUBMISSIONS_BODY), ("BRK", 0, 200, SUBMISSIONS_BODY), ("REJ", 0, 404, "")],
              [("NEW", 0, 200, CHART_BODY)])
    cons = constituents(spark, ["NEW", "BRK", "REJ", "NEW"])
    report = {r.ticker: (r.outcome, r.facts_added, r.filings_added)
              for r in loads.load_filings_and_facts(lake, cons, f).collect()}
    assert report == {"NEW": ("loaded", 4, 2), "BRK": ("loaded", 4, 2), "REJ": ("rejected", 0, 0)}
    facts = lake.read("company_facts")
    assert facts.where(F.col("ticker") == "BRK").count() == 4  # stored facts replaced, not added to
    assert lake.read("SEC_filings").count() == 4
    assert {r.reason for r in lake.read("payload_rejects").collect()} == {"malformed_json", "http_status"}

    again = {r.ticker: (r.outcome, r.facts_added, r.filings_added)
             for r in loads.load_filings_and_facts(lake, cons, f).collect()}
    assert again == {"NEW": ("skipped", 0, 0), "BRK": ("skipped", 0, 0), "REJ": ("rejected", 0, 0)}
    assert lake.read("company_facts").count() == 8 and lake.read("SEC_filings").count() == 4

    only = loads.load_filings_and_facts(lake, cons, f, tickers=["REJ", "nope", "new"]).collect()
    assert [(r.ticker, r.outcome) for r in only] == [("REJ", "rejected")]

    bars = loads.load_prices(lake, f.chart_payloads)
    got = sorted((r.ticker, r.yearMonthDay, r.adjClose, r.quarter_meanADJclose, r.month_meanADJclose)
                 for r in bars.collect())
    # The filing span of NEW runs from 2021-03-31 to 2021-06-01, both days kept.
    assert got == [("NEW", "20210331", 30.0, 30.0, 30.0), ("NEW", "20210401", 40.0, 40.0, 40.0)]
    assert loads.load_prices(lake, f.chart_payloads).count() == 0

    j = facts_prices_filings(lake.read("company_facts"), lake.read("stock_prices"), lake.read("SEC_filings"), "NEW")
    assert sorted((r.fintype, r.adjclose) for r in j.collect()) == [("Assets", 30.0), ("Revenues", 30.0),
                                                                       ("SharesFirst", 30.0)]


def test_resume_interrupted_load(spark, tmp_root):
    lake = Lake(spark, tmp_root)
    stored_facts(spark, lake, "CRASH", 2)
    stored_facts(spark, lake, "LOST", 5)
    f = feeds(spark, [("CRASH", 0, 200, FACTS_BODY)], [("CRASH", 0, 200, SUBMISSIONS_BODY)], [])
    got = {r.ticker: (r.outcome, r.facts_rows, r.filings_added)
           for r in loads.resume_interrupted_load(lake, f).collect()}
    assert got == {"CRASH": ("repaired", 4, 2), "LOST": ("unrepaired", 5, 0)}
    again = {r.ticker: r.outcome for r in loads.resume_interrupted_load(lake, f).collect()}
    assert again == {"LOST": "unrepaired"}
    assert lake.read("company_facts").count() == 9 and lake.read("SEC_filings").count() == 2


def test_load_tickers_and_one_ticker(spark, tmp_root):
    lake = Lake(spark, tmp_root)
    f = feeds(spark, [("AAA", 0, 200, FACTS_BODY)], [("AAA", 0, 200, SUBMISSIONS_BODY)],
              [("AAA", 0, 200, CHART_BODY)])
    directory = spark.createDataFrame([("0", 1234, "AAA", "Alpha"), ("1", 99, "AAA", "Alpha")],
                                      "entry_key string, cik_str bigint, ticker string, title string")
    page = ("<table><tr><th>Symbol</th><th>Security</th><th>GICS Sector</th><th>GICS Sub-Industry</th>"
            "<th>Headquarters Location</th><th>Date added</th><th>CIK</th><th>Founded</th></tr>"
            "<tr><td>AAA</td><td>Alpha</td><td>Energy</td><td>Oil</td><td>X</td><td></td><td>1234</td><td>1</td></tr>"
            "</table>")
    pages = spark.createDataFrame([(1, page)], "page_id bigint, html string")
    requests = spark.createDataFrame([(1, 7, T0, "AAA", None, False), (2, 7, T0, " aaa", None, False)],
                                     "request_id bigint, list_id bigint, requested_at timestamp_ntz, ticker string, "
                                     "cik string, dims_loaded boolean")
    out = [tuple(r) for r in loads.load_tickers(lake, requests, 7, directory, pages, f).collect()]
    assert out == [("AAA", "loaded", 4, 2, 2)]
    assert lake.read("spy500").count() == 1 and lake.read("ticker_sec").count() == 2
    out = [tuple(r) for r in loads.load_tickers(lake, requests, 7, directory, pages, f).collect()]
    assert out == [("AAA", "skipped", 0, 0, 0)]

    one = Lake(spark, tmp_root + "/one")
    r = loads.load_one_ticker(one, "AAA", directory, f).collect()[0]
    assert (r.cik10D, r.facts_added, r.filings_added, r.bars_added) == ("0000000099", 4, 2, 2)
    assert one.read("SEC_filings").collect()[0].fileURL.startswith(
        "https://www.sec.gov/Archives/edgar/data/0000000099/")
    none = loads.load_one_ticker(one, "ZZZ", directory, f).collect()[0]
    assert (none.cik10D, none.facts_added, none.bars_added) == (None, 0, 0)


def test_quarantine_is_not_repeated_by_reruns(spark, tmp_root):
    lake = Lake(spark, tmp_root)
    f = feeds(spark, [("BAD", 0, 500, "")], [("BAD", 0, 200, "{trunc")], [])
    cons = constituents(spark, ["BAD"])
    loads.load_filings_and_facts(lake, cons, f)
    loads.load_filings_and_facts(lake, cons, f)
    got = sorted((r.source, r.reason) for r in lake.read("payload_rejects").collect())
    assert got == [("facts", "http_status"), ("submissions", "malformed_json")]


def test_odd_ticker_text_survives_partitioned_load(spark, tmp_root):
    lake = Lake(spark, tmp_root)
    odd = ["001", "BRK.B", "abc-d"]
    f = feeds(spark, [(t, 0, 200, FACTS_BODY) for t in odd], [(t, 0, 200, SUBMISSIONS_BODY) for t in odd], [])
    report = {r.ticker: r.outcome for r in loads.load_filings_and_facts(lake, constituents(spark, odd), f).collect()}
    assert report == {t: "loaded" for t in odd}
    for table in ("company_facts", "SEC_filings"):
        got = sorted(r.ticker for r in lake.read(table).select("ticker").distinct().collect())
        assert got == sorted(odd), table


def test_payload_without_facts_empties_the_stored_ones(spark, tmp_root):
    lake = Lake(spark, tmp_root)
    for ticker in ("^E+1 x", "KEEP"):
        stored_facts(spark, lake, ticker, 2)
    no_facts = '{"facts": {"us-gaap": {}}}'
    f = feeds(spark, [("^E+1 x", 0, 200, no_facts)], [("^E+1 x", 0, 200, SUBMISSIONS_BODY)], [])
    report = [tuple(r) for r in loads.load_filings_and_facts(lake, constituents(spark, ["^E+1 x"]), f).collect()]
    assert report == [("^E+1 x", "loaded", 0, 2)]
    assert [r.ticker for r in lake.read("company_facts").collect()] == ["KEEP"] * 2

    f = feeds(spark, [("KEEP", 0, 200, no_facts)], [("KEEP", 0, 200, SUBMISSIONS_BODY)], [])
    assert [tuple(r) for r in loads.resume_interrupted_load(lake, f).collect()] == [("KEEP", "repaired", 0, 2)]
    assert lake.read("company_facts").count() == 0 and loads.resume_interrupted_load(lake, f).count() == 0
