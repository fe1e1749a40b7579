import datetime as dt

from pyspark.sql import functions as F

from finlake.sources import payloads
from tests.payload_samples import (
    CHART_BODY, CHART_DDL, CHART_ERROR_BODY, FACTS_BODY, FETCH_DDL, SHORT_ARRAY_SUBMISSIONS, SUBMISSIONS_BODY,
    UNEQUAL_CHART_BODY,
)

T0 = dt.datetime(2026, 12, 1, 10, 0, 0)


def fact_feed(spark, rows):
    return spark.createDataFrame([(i, t, "0000001234", T0, s, b) for i, (t, s, b) in enumerate(rows, 1)], FETCH_DDL)


def chart_feed(spark, rows):
    return spark.createDataFrame([(i, t, T0, 0, 0, "1d", s, b) for i, (t, s, b) in enumerate(rows, 1)], CHART_DDL)


def test_company_facts_first_unit_only(spark):
    out = payloads.decode_company_facts(fact_feed(spark, [("AAA", 200, FACTS_BODY)]))
    got = sorted((r.finType, r.val, r.monthWindow, r.yearMonthDay) for r in out.collect())
    assert got == sorted([("Revenues", 500.0, 2, "20210331"), ("Revenues", 7.0, 0, "20210403"),
                          ("Assets", 9000.0, None, "20210331"), ("SharesFirst", 100.0, None, "20210331")])
    rev = out.where((F.col("finType") == "Revenues") & (F.col("val") == 500)).collect()[0]
    assert (rev.label, rev.description, rev.accessionNumber, rev.fp, rev.form, rev.filed, rev.start) == \
        ("Revenues", "Sales.", "0000001234-21-000001", "Q1", "10-Q", "2021-05-03", "2021-01-01")
    assets = out.where(F.col("finType") == "Assets").collect()[0]
    assert assets.description is None and assets.start is None


def test_company_facts_repeated_payloads_repeat_rows(spark):
    out = payloads.decode_company_facts(fact_feed(spark, [("AAA", 200, FACTS_BODY), ("AAA.B", 200, FACTS_BODY)]))
    assert out.count() == 8
    assert {r.ticker for r in out.collect()} == {"AAA", "AAA.B"}


def test_company_facts_narrow(spark):
    out = payloads.decode_company_facts_narrow(fact_feed(spark, [("AAA", 200, FACTS_BODY)]))
    r = out.where(F.col("val") == 500).collect()[0]
    assert (r.fy, r.frame, str(r.endFormat), str(r.startFormat), r.time, r.monthWindow) == \
        (2021, "CY2021Q1", "2021-03-31", "2021-01-01", "2103", 2)
    r = out.where(F.col("val") == 7).collect()[0]
    assert r.fy is None and r.frame is None and r.startFormat is None


def test_filings_decode(spark):
    out = payloads.decode_filings(fact_feed(spark, [("AAA", 200, SUBMISSIONS_BODY)]))
    rows = sorted(out.collect(), key=lambda r: r.accessionNumber)
    assert [r.yearMonthDay for r in rows] == ["20210331", "20210601"]
    assert rows[0].fileURL == "https://www.sec.gov/Archives/edgar/data/0000001234/000000123421000001/q1.htm"
    assert rows[1].fileURL.endswith("/000000123421000002/")
    assert (rows[0].size, rows[0].isXBRL, rows[1].items) == (1000, 1, "2.02")


def test_stock_prices_means(spark):
    out = payloads.decode_stock_prices(chart_feed(spark, [("AAA", 200, CHART_BODY)]))
    got = sorted((r.yearMonthDay, r.adjClose, r.quarter_meanADJclose, r.month_meanADJclose) for r in out.collect())
    assert got == [("20210201", 10.0, 20.0, 10.0), ("20210329", 20.0, 20.0, 25.0), ("20210330", None, 20.0, 25.0),
                   ("20210331", 30.0, 20.0, 25.0), ("20210401", 40.0, 40.0, 40.0)]


def test_reject_reasons(spark):
    # Bodies below are made up: an HTML error page, truncated JSON, empty text and
    # structurally incomplete documents.
    facts = fact_feed(spark, [("A", 404, "<html>No such company</html>"), ("B", 200, FACTS_BODY[:40]),
                              ("C", 200, ""), ("D", 200, '{"facts": {"dei": {}}}'), ("E", 200, FACTS_BODY),
                              ("F", 200, "[1, 2]")])
    subs = fact_feed(spark, [("G", 200, SHORT_ARRAY_SUBMISSIONS), ("H", 200, SUBMISSIONS_BODY),
                             ("I", 500, SUBMISSIONS_BODY)])
    charts = chart_feed(spark, [("J", 200, CHART_ERROR_BODY), ("K", 200, UNEQUAL_CHART_BODY), ("L", 200, CHART_BODY),
                                ("M", 429, "")])
    rej = {(r.source, r.ticker): r.reason for r in payloads.payload_rejects(facts, subs, charts).collect()}
    assert rej == {("facts", "A"): "http_status", ("facts", "B"): "malformed_json", ("facts", "C"): "malformed_json",
                   ("facts", "D"): "missing_data", ("facts", "F"): "missing_data",
                   ("submissions", "G"): "unequal_arrays", ("submissions", "I"): "http_status",
                   ("chart", "J"): "missing_data", ("chart", "K"): "unequal_arrays", ("chart", "M"): "http_status"}
    # Rejected payloads give no rows, and the good ones still decode.
    assert payloads.decode_stock_prices(charts).select("ticker").distinct().collect()[0].ticker == "L"
    assert {r.ticker for r in payloads.decode_filings(subs).collect()} == {"H"}
    report = {(r.source, r.outcome): r.n_payloads for r in payloads.payload_quality_report(facts, subs, charts).collect()}
    assert report[("facts", "ok")] == 1 and report[("chart", "ok")] == 1 and report[("facts", "malformed_json")] == 2


def test_latest_usable_skips_bad_newer_payload(spark):
    rows = [(1, "AAA", "1", T0, 200, FACTS_BODY), (2, "AAA", "1", T0 + dt.timedelta(days=1), 200, "{trunc"),
            (3, "AAA", "1", T0, 200, FACTS_BODY)]
    parsed = payloads.parse_fact_payloads(spark.createDataFrame(rows, FETCH_DDL))
    got = payloads.latest_usable(parsed).collect()
    assert [(r.ticker, r.fetch_id) for r in got] == [("AAA", 3)]


def test_payload_freshness(spark):
    later = T0 + dt.timedelta(days=3)
    facts = spark.createDataFrame([(1, "A", "1", T0, 200, FACTS_BODY), (2, "A", "1", later, 500, ""),
                                   (3, "B", "1", T0, 404, "")], FETCH_DDL)
    subs = spark.createDataFrame([], FETCH_DDL)
    charts = spark.createDataFrame([], CHART_DDL)
    got = {(r.source, r.ticker): (r.n_fetches, r.n_usable, r.days_since_usable)
           for r in payloads.payload_freshness(facts, subs, charts).collect()}
    assert got == {("facts", "A"): (2, 1, 3), ("facts", "B"): (1, 0, None)}


def test_spread_concepts_give_the_same_rows(spark):
    import os
    from finlake.sources.tables import read_input
    from finlake.testing import as_multiset
    from tests.conftest import data_root
    parsed = payloads.parse_fact_payloads(read_input(spark, os.path.join(data_root(), "odd"), "fact_payloads"))
    a = as_multiset(payloads.company_facts_rows(parsed).collect())
    b = as_multiset(payloads.company_facts_rows(parsed, spread=True).collect())
    assert a == b and sum(a.values()) > 0


def test_text_after_the_json_value_makes_a_payload_malformed(spark):
    """The trailing text is made up."""
    parsers = {"facts": (payloads.parse_fact_payloads, FACTS_BODY), "submissions": (payloads.parse_submission_payloads, SUBMISSIONS_BODY),
               "chart": (payloads.parse_chart_payloads, CHART_BODY)}
    for parse, body in parsers.values():
        bodies = [body, f" {body}\n", f"{body} x", f"{body}}}", f"{body}]", f"{body},{body}", body[:-1]]
        rows = spark.createDataFrame(list(enumerate(bodies)), "fetch_id int, body string").withColumn("status", F.lit(200))
        found = {r.fetch_id: r.reason for r in parse(rows).select("fetch_id", "reason").collect()}
        assert found == {0: None, 1: None, **{k: "malformed_json" for k in range(2, 7)}}
