"""Lake writes, scans and upserts on filing and fact rows made up for the tests."""

import pytest
from pyspark.sql import functions as F

from finlake.lake import Lake
from finlake.operators.upserts import DuplicateKeyError, upsert
from finlake.schemas import STORED_FACT_COLUMNS
from finlake.sources.tables import scan_table, sql_by_path

FILING_COLS = ("accessionNumber string, filingDate string, reportDate string, acceptanceDateTime string, act string, "
               "form string, fileNumber string, filmNumber string, items string, size bigint, isXBRL int, "
               "isInlineXBRL int, primaryDocument string, primaryDocDescription string, fileURL string, "
               "yearMonthDay string, ticker string")


def filing(accn, ticker, form="10-Q", date="2021-05-03"):
    return (accn, date, "", "", "", form, "", "", "", 1, 1, 1, "d.htm", "", "u", date.replace("-", ""), ticker)


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_filings_semantics(spark, tmp_root):
    lake = Lake(spark, tmp_root)
    stored = spark.createDataFrame([filing("a-1", "AAA"), filing("a-1", "AAA"), filing("a-2", "AAA"),
                                    filing("a-1", "AAA.B"), filing("b-1", "BBB")], FILING_COLS)
    lake.write_partitioned(stored, "SEC_filings", mode="overwrite")
    updates = spark.createDataFrame([filing("a-1", "AAA", form="10-Q/A"), filing("a-3", "AAA")], FILING_COLS)
    merged = rows_of(upsert(lake, "SEC_filings", updates))
    got = sorted((r[16], r[0], r[5]) for r in merged)
    assert got == [("AAA", "a-1", "10-Q/A"), ("AAA", "a-2", "10-Q"), ("AAA", "a-3", "10-Q"),
                   ("AAA.B", "a-1", "10-Q"), ("BBB", "b-1", "10-Q")]
    assert rows_of(upsert(lake, "SEC_filings", updates)) == merged
    assert rows_of(upsert(lake, "SEC_filings", updates.limit(0))) == merged


def test_upsert_rejects_duplicate_keys_without_writing(spark, tmp_root):
    lake = Lake(spark, tmp_root)
    lake.write_partitioned(spark.createDataFrame([filing("a-1", "AAA")], FILING_COLS), "SEC_filings", "overwrite")
    dup = spark.createDataFrame([filing("a-9", "AAA"), filing("a-9", "AAA", form="8-K")], FILING_COLS)
    with pytest.raises(DuplicateKeyError):
        upsert(lake, "SEC_filings", dup)
    assert [r.accessionNumber for r in lake.read("SEC_filings").collect()] == ["a-1"]


def test_upsert_creates_missing_target_and_matches_null_start(spark, tmp_root):
    lake = Lake(spark, tmp_root)
    cols = ("finType string, label string, description string, end string, val double, accessionNumber string, "
            "fp string, form string, filed string, start string, monthWindow int, yearMonthDay string, ticker string")
    first = spark.createDataFrame([("Assets", None, None, "2021-03-31", 1.0, "x-1", "Q1", "10-Q", "2021-05-01", None,
                                    None, "20210331", "AAA")], cols)
    upsert(lake, "company_facts", first)
    second = first.withColumn("val", F.lit(2.0))
    merged = upsert(lake, "company_facts", second).collect()
    assert [(r.val, r.start) for r in merged] == [(2.0, None)]


def test_partitioned_round_trip_keeps_ticker_text(spark, tmp_root):
    lake = Lake(spark, tmp_root)
    cols = ", ".join(f"`{c}` string" if c != "val" else "val double" for c in STORED_FACT_COLUMNS)
    base = ["C", "l", "d", "2021-03-31", 1.0, "x-1", "Q1", "10-Q", "2021-05-01", None, "20210331"]
    rows = [tuple(base + [t]) for t in ["001", "BRK.B", "abc-d", "001"]] + [tuple(base[:4] + [float("nan")] + base[5:] + ["Z"])]
    df = spark.createDataFrame(rows, cols)
    lake.write_partitioned(df, "reported_facts", mode="append")
    lake.write_partitioned(df, "reported_facts", mode="append")
    back = scan_table(spark, tmp_root, "reported_facts")
    assert back.columns == STORED_FACT_COLUMNS
    assert sorted(r.ticker for r in back.collect()) == sorted(["001", "BRK.B", "abc-d", "001", "Z"] * 2)
    one = sql_by_path(spark, lake.path("reported_facts"), "001")
    assert one.count() == 4 and {r.ticker for r in one.collect()} == {"001"}
    assert sql_by_path(spark, lake.path("reported_facts"), "nope").count() == 0


def test_write_modes(spark, tmp_root):
    lake = Lake(spark, tmp_root)
    p = spark.createDataFrame([(1.0, "A", "20210101"), (float("nan"), "A", "20210102"), (None, "B", "20210101")],
                              "adjClose double, ticker string, yearMonthDay string")
    lake.write_table(p, "daily_prices", "overwrite")
    lake.write_table(p, "daily_prices", "append")
    assert lake.read("daily_prices").count() == 6
    lake.write_table(p, "daily_prices", "overwrite")
    assert lake.read("daily_prices").count() == 3


def test_conform_binds_by_name_and_fails_on_missing_column(spark):
    from finlake.schemas import conform
    df = spark.createDataFrame([("20210101", "A", "1.5")], "yearMonthDay string, ticker string, adjClose string")
    out = conform(df, "daily_prices")
    assert out.columns == ["adjClose", "ticker", "yearMonthDay"] and out.collect()[0].adjClose == 1.5
    with pytest.raises(ValueError, match="adjClose"):
        conform(df.drop("adjClose"), "daily_prices")


def test_directory_csv_round_trip_binds_by_header(spark, tmp_root):
    from finlake.sources.directory import scan_directory_csv, write_directory_csv
    # Made-up directory rows with commas, quotes, ampersands, accents and a null title.
    rows = [(1, "A.B", 'Alpha, "The" & Co'), (2, "ÞOR", "Þórs Martor"), (3, "N", None)]
    d = spark.createDataFrame(rows, "cik_str bigint, ticker string, title string")
    write_directory_csv(d.select("title", "ticker", "cik_str"), tmp_root + "/csv")
    back = scan_directory_csv(spark, tmp_root + "/csv")
    assert back.columns == ["cik_str", "ticker", "title"]
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)
