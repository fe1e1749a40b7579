from finlake.__main__ import main
from finlake.jobs import index_constituents, job_names
from finlake.lake import Lake
from finlake.sources.tables import read_input
from tests.conftest import data_root


def test_cli_lists_jobs(capsys):
    main(["--list"])
    listed = capsys.readouterr().out.split()
    assert listed == job_names() and "facts_prices_filings" in listed and "load_dimensions" in listed


def test_cli_loads_a_request_list(spark, tmp_root):
    folder = f"{data_root()}/sf0.001"
    list_id = read_input(spark, folder, "load_requests").agg({"list_id": "min"}).first()[0]
    main(["load_tickers", folder, "--lake", f"{tmp_root}/lake", "--list-id", str(list_id), "--out", f"{tmp_root}/report"])
    report = spark.read.parquet(f"{tmp_root}/report").collect()
    lake = Lake(spark, f"{tmp_root}/lake")
    assert report
    for table, added in (("company_facts", "facts_added"), ("SEC_filings", "filings_added"), ("stock_prices", "bars_added")):
        assert lake.read_or_empty(table).count() == sum(r[added] for r in report)


def test_cli_answers_every_request(spark, tmp_root):
    folder = f"{data_root()}/sf0.001"
    asked = read_input(spark, folder, "load_requests").select("request_id", "list_id", "ticker").collect()
    symbols = {r.Symbol for r in index_constituents(spark, folder).collect()}
    lake, tables = Lake(spark, f"{tmp_root}/lake"), {"facts_added": "company_facts", "filings_added": "SEC_filings", "bars_added": "stock_prices"}

    def run(out):
        main(["run_load_requests", folder, "--lake", lake.root, "--out", f"{tmp_root}/{out}"])
        return spark.read.parquet(f"{tmp_root}/{out}").collect()

    first = run("first")
    assert sorted(map(tuple, asked)) == sorted(tuple(r)[:3] for r in first)
    assert all((r.outcome == "unknown") == (r.ticker not in symbols) for r in first)
    for column, table in tables.items():
        added = {r.ticker: r[column] for r in first}  # requests for one ticker share an answer
        stored = {r.ticker: r["count"] for r in lake.read(table).groupBy("ticker").count().collect()}
        assert {t: n for t, n in added.items() if n} == stored

    again = run("again")
    assert {r.outcome for r in again} <= {"skipped", "rejected", "unknown"}
    assert not any(r[c] for r in again for c in tables)
