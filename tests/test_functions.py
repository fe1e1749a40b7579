from pyspark.sql import functions as F

from finlake.functions import (
    cik10, cik_prefix, date_key, date_to_epoch, epoch_to_date, format_date_key, iso_to_date, month_window,
    pad_cik, register_format_date_key, strip_cik_prefix,
)
from finlake.functions.text import normalize_column_name


def test_pad_cik(spark):
    df = spark.createDataFrame([(1234,), (1234567890,), (12345678901,), (None,)], "c bigint")
    got = [r[0] for r in df.select(pad_cik("c")).collect()]
    assert got == ["0000001234", "1234567890", None, None]


def test_cik_prefix_both_ways(spark):
    df = spark.createDataFrame([("0000001234",), ("CIK0000001234",), ("1234",)], "c string")
    got = df.select(cik_prefix("c"), strip_cik_prefix("c"), cik10("c")).collect()
    assert [r[0] for r in got] == ["CIK0000001234", "CIK0000001234", "CIK1234"]
    assert [r[1] for r in got] == ["0000001234", "0000001234", "1234"]
    assert [r[2] for r in got] == ["0000001234"] * 3


def test_month_window_blocks(spark):
    # Periods of -5, 0, 29, 30, 89, 90 and 364 days.
    ends = ["2020-12-27", "2021-01-01", "2021-01-30", "2021-01-31", "2021-03-31", "2021-04-01", "2021-12-31"]
    df = spark.createDataFrame([("2021-01-01", e) for e in ends], "s string, e string")
    got = [r[0] for r in df.select(month_window("s", "e")).collect()]
    assert got == [0, 0, 0, 1, 2, 3, 12]


def test_month_window_invalid_dates_give_zero(spark):
    df = spark.createDataFrame([(None, "2021-03-31"), ("2019-06-31", "2019-09-30"), ("2021-01-01", "junk")],
                               "s string, e string")
    assert [r[0] for r in df.select(month_window("s", "e")).collect()] == [0, 0, 0]


def test_date_key_fallback(spark):
    rows = [("2021-03-31", "2021-01-01"), ("", "2021-06-01"), (None, "2021-06-01"), ("junk", "2021-06-01"),
            ("2019-06-31", "2019-04-01"), ("", ""), ("2021-3-5", None)]
    df = spark.createDataFrame(rows, "a string, b string")
    got = [r[0] for r in df.select(date_key("a", "b")).collect()]
    assert got == ["20210331", "20210601", "20210601", "20210601", "20190401", None, None]


def test_iso_to_date_is_strict(spark):
    df = spark.createDataFrame([("2021-03-31",), ("2021-3-31",), (" 2021-03-31",), ("2021-02-30",)], "a string")
    got = [r[0] for r in df.select(iso_to_date("a")).collect()]
    assert str(got[0]) == "2021-03-31" and got[1:] == [None, None, None]


def test_epoch_round_trip_in_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(1617197400,)], "t bigint")
        d = df.select(epoch_to_date("t").alias("d")).collect()[0]["d"]
        assert str(d) == "2021-03-31"
        e = df.select(date_to_epoch(F.lit("2021-03-31").cast("date"))).collect()[0][0]
        assert e == 1617148800
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_format_date_key_dataframe_and_sql_agree(spark):
    df = spark.createDataFrame([("20210331",), ("",), ("2021",), (None,)], "k string")
    name = register_format_date_key(spark)
    got = df.select(format_date_key("k").alias("a"), F.call_function(name, F.col("k")).alias("b")).collect()
    assert [r["a"] for r in got] == ["2021-03-31", "--", "2021--", None]
    assert all(r["a"] == r["b"] for r in got)
    assert spark.sql(f"SELECT {name}('20210331')").collect()[0][0] == "2021-03-31"


def test_normalize_column_name():
    assert normalize_column_name(" GICS Sub-Industry ") == "GICS_Sub_Industry"
    assert normalize_column_name("Date added") == "Date_added"


def test_period_labels_and_lookback(spark):
    from finlake.functions import lookback_range, month_period_label, quarter_period_label
    from finlake.functions.text import normalize_columns
    df = spark.createDataFrame([("2021-03-05",)], "d string").select(F.to_date("d").alias("d"))
    r = df.select(quarter_period_label("d"), month_period_label("d")).collect()[0]
    assert tuple(r) == ("Q1-2021", "Month3-2021")
    end, start = lookback_range(F.lit("2021-03-31 00:00:00").cast("timestamp"), 1)
    e, s = spark.range(1).select(end, start).collect()[0]
    assert e == 1617148800 and e - s == 366 * 86400
    assert normalize_columns(spark.createDataFrame([(1,)], "`GICS Sub-Industry` int")).columns == ["GICS_Sub_Industry"]


def test_request_plan_bounds(spark):
    from finlake.plans.requests import request_plan
    d = spark.createDataFrame([("0", 1234, "BRK.B", "x"), ("1", 99, "BRK.B", "x"), ("2", 5, "NEW", "y")],
                              "entry_key string, cik_str bigint, ticker string, title string")
    f = spark.createDataFrame([("BRK.B", "20210331"), ("BRK.B", "20210601"), ("BRK.B", "")],
                              "ticker string, yearMonthDay string")
    rows = {r.ticker: r for r in request_plan(d, f, as_of="2026-12-01 00:00:00").collect()}
    b = rows["BRK.B"]
    assert (b.cik10D, b.period1, b.period2) == ("0000000099", 1617148800, 1622592000)
    assert b.facts_url == "https://data.sec.gov/api/xbrl/companyfacts/CIK0000000099.json"
    assert b.submissions_url == "https://data.sec.gov/submissions/CIK0000000099.json"
    assert b.chart_url == ("https://query2.finance.yahoo.com/v8/finance/chart/BRK.B?period1=1617148800"
                           "&period2=1622592000&interval=1d")
    n = rows["NEW"]
    assert n.period2 == 1796083200 and n.period2 - n.period1 == 24 * 366 * 86400
