"""Physical plans: everything stays in the JVM, filters reach the scans, and the
per-payload means share one exchange."""

import os

import pytest

from finlake import jobs
from finlake.sources.payloads import decode_stock_prices
from finlake.sources.tables import read_input
from tests.conftest import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

JOBS = [n for n in ["facts_prices_filings", "fact_price_asof", "latest_fact_values", "annual_growth",
                    "quarter_mean_price", "rolling_mean_price", "price_forward_fill", "filing_price_reaction",
                    "company_facts", "decoded_filings", "stock_prices", "payload_rejects", "index_constituents",
                    "approx_price_quantiles", "concept_wide_table", "duplicate_row_audit", "request_plan"]]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_in_plans(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, os.path.join(data_root(), "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_ticker_filter_reaches_every_scan(spark):
    df = jobs.facts_prices_filings(spark, os.path.join(data_root(), "sf0.001"), ticker="QXT")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("PushedFilters: [IsNotNull(ticker), EqualTo(ticker,QXT)") == 3, plan


def test_scans_read_only_needed_columns(spark):
    df = jobs.facts_prices_filings(spark, os.path.join(data_root(), "sf0.001"))
    plan = plan_of(df)
    assert "ReadSchema: struct<finType:string,val:double,accessionNumber:string,yearMonthDay:string,ticker:string>" \
        in plan
    assert "ReadSchema: struct<accessionNumber:string,fileURL:string,ticker:string>" in plan


def test_quarter_and_month_means_share_one_exchange(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = decode_stock_prices(read_input(spark, os.path.join(data_root(), "sf0.001"), "chart_payloads"))
        assert plan_of(df).count("Exchange hashpartitioning") == 1
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_ticker_filter_prunes_lake_partitions(spark, tmp_root):
    from finlake.lake import Lake
    from finlake.operators.joins import facts_prices_filings
    from pyspark.sql import functions as F
    d = os.path.join(data_root(), "sf0.001")
    lake = Lake(spark, tmp_root)
    lake.write_partitioned(read_input(spark, d, "reported_facts").withColumn("monthWindow", F.lit(None).cast("int")),
                           "company_facts", "overwrite")
    lake.write_partitioned(read_input(spark, d, "filing_index"), "SEC_filings", "overwrite")
    prices = read_input(spark, d, "daily_prices").withColumn("quarter_meanADJclose", F.lit(None).cast("double")) \
        .withColumn("month_meanADJclose", F.lit(None).cast("double"))
    lake.write_partitioned(prices, "stock_prices", "overwrite")
    df = facts_prices_filings(lake.read("company_facts"), lake.read("stock_prices"), lake.read("SEC_filings"), "QXT")
    plan = plan_of(df)
    assert plan.count("PartitionFilters: [isnotnull(ticker") == 3 and plan.count("(ticker") >= 3, plan
    assert df.count() == jobs.facts_prices_filings(spark, d, "QXT").count()
