"""Properties: results do not depend on partitioning; two load runs equal one."""

import datetime as dt
import os

import pytest

from finlake import jobs
from finlake.lake import Lake
from finlake.plans import loads
from finlake.testing import as_multiset
from tests.conftest import data_root
from tests.payload_samples import FACTS_BODY, FETCH_DDL, SUBMISSIONS_BODY
from tests.test_loads import constituents

JOBS = ["latest_fact_values", "fact_price_asof", "rolling_mean_price", "filings_by_form_month", "annual_growth",
        "company_facts", "stock_prices", "index_constituents", "company_groups", "price_forward_fill"]


@pytest.mark.parametrize("name", JOBS)
def test_results_do_not_depend_on_partition_count(spark, name):
    d = os.path.join(data_root(), "odd")
    results = []
    for n in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        try:
            results.append(as_multiset(getattr(jobs, name)(spark, d).collect()))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
            spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert results[0] == results[1]


def test_two_load_runs_equal_one(spark, tmp_root):
    t0 = dt.datetime(2026, 12, 1)
    fp = spark.createDataFrame([(1, "A", "1", t0, 200, FACTS_BODY), (2, "B", "1", t0, 200, FACTS_BODY)], FETCH_DDL)
    sp = spark.createDataFrame([(1, "A", "1", t0, 200, SUBMISSIONS_BODY), (2, "B", "1", t0, 200, SUBMISSIONS_BODY)],
                               FETCH_DDL)
    feeds = loads.Feeds(fp, sp, spark.createDataFrame([], "fetch_id bigint, ticker string, fetched_at timestamp_ntz, "
                                                          "period1 bigint, period2 bigint, interval string, status int, "
                                                          "body string"))
    cons = constituents(spark, ["A", "B"])
    one, two = Lake(spark, tmp_root + "/one"), Lake(spark, tmp_root + "/two")
    loads.load_filings_and_facts(one, cons, feeds)
    loads.load_filings_and_facts(two, cons, feeds, ["A"])
    loads.load_filings_and_facts(two, cons, feeds, ["B"])
    for table in ("company_facts", "SEC_filings"):
        assert as_multiset(one.read(table).collect()) == as_multiset(two.read(table).collect())
