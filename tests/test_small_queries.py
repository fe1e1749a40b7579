"""Small queries and table merges on built rows and stored tables."""

from collections import Counter, defaultdict

from finlake import jobs
from finlake.lake import Lake
from finlake.operators.facts import sampled_facts
from finlake.operators.upserts import touched_partitions
from finlake.sources.tables import read_input
from tests.conftest import data_root


def test_sample_is_the_same_however_the_scan_is_split(spark):
    facts = read_input(spark, f"{data_root()}/sf0.01", "reported_facts")
    found = []
    for size in ("128m", "64k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        found.append(sorted(map(str, sampled_facts(facts, 0.05, seed=3).collect())))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found[0] == found[1] and found[0]


def test_merges_read_only_the_range_of_touched_tickers(spark, tmp_root):
    lake = Lake(spark, tmp_root)
    prices = spark.createDataFrame([(1.0, t, "20210104", 1.0, 1.0) for t in "ABCD"],
                                   "adjClose double, ticker string, yearMonthDay string, quarter_meanADJclose double, month_meanADJclose double")
    lake.write_partitioned(prices, "stock_prices", mode="overwrite")
    stored = touched_partitions(lake.read("stock_prices"), prices.where("ticker in ('B', 'C')"))
    assert {r.ticker for r in stored.collect()} == {"B", "C"}
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert "(ticker" in plan.split("PartitionFilters: [")[1].split("]")[0] and ">= B" in plan


def test_rejects_are_read_from_the_quarantine_table(spark):
    found = jobs.payload_rejects(spark, f"{data_root()}/sf0.01")
    assert "/finlake-quarantine-" in found.inputFiles()[0]
    assert found.count() == found.select("source", "fetch_id").distinct().count() > 0


def test_bookmark_preview_and_union(spark):
    folder = f"{data_root()}/sf0.001"
    assert jobs.preview(spark, folder).count() > 0
    assert jobs.ticker_bookmark(spark, folder).count() == 1
    assert jobs.union_batches(spark, folder).count() > read_input(spark, folder, "reported_facts").count()


def test_approximate_filers_are_close_to_the_exact_counts(spark):
    folder = f"{data_root()}/sf0.01"
    tickers, n_rows = defaultdict(set), Counter()
    for r in read_input(spark, folder, "filing_index").select("form", "filingDate", "ticker").collect():
        key = r.form, r.filingDate and r.filingDate[:4]
        n_rows[key] += 1
        tickers[key].add(r.ticker)
    found = {(r.form, r.year): r for r in jobs.approx_filers_per_form_year(spark, folder).collect()}
    assert {k: r.n_rows for k, r in found.items()} == n_rows
    assert all(abs(r.n_tickers - len(tickers[k] - {None})) <= 0.05 * len(tickers[k]) for k, r in found.items())
