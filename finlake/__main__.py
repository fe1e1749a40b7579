"""Run a job from the command line.

    python -m finlake JOB DATA_DIR [--out PATH] [--show N] [--checkpoint-dir DIR]
    python -m finlake load_tickers DATA_DIR --lake DIR --list-id N [--checkpoint-dir DIR]
    python -m finlake run_load_requests DATA_DIR --lake DIR [--checkpoint-dir DIR]

JOB is a function of :mod:`finlake.jobs` (``python -m finlake --list`` prints them).  The
result is written as Parquet to ``--out`` or, without it, its first rows are shown.
``load_tickers`` loads the tickers of one request list into the tables under ``--lake`` and
reports what it loaded; ``run_load_requests`` works off all lists and answers each request.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from finlake import jobs
from finlake.jobs import job_names
from finlake.lake import Lake
from finlake.plans import loads
from finlake.sources.payloads import read_payloads
from finlake.sources.tables import read_input


LOADS = ("load_tickers", "run_load_requests")


def load_requests(spark: SparkSession, data_dir: str, lake_dir: str, list_id: int | None = None) -> DataFrame:
    """Load what one request list in ``data_dir``, or all of them, ask for into the lake at ``lake_dir``."""
    feeds = loads.Feeds(*[read_payloads(spark, data_dir, f"{kind}_payloads") for kind in ("fact", "submission", "chart")])
    requests, directory, pages = [read_input(spark, data_dir, t) for t in ("load_requests", "company_directory", "index_pages")]
    lake = Lake(spark, lake_dir)
    if list_id is None:
        return loads.run_load_requests(lake, requests, directory, pages, feeds)
    return loads.load_tickers(lake, requests, list_id, directory, pages, feeds)


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="finlake", description="Run a finlake job over a data folder.")
    p.add_argument("job", nargs="?", help="job name")
    p.add_argument("data_dir", nargs="?", help="folder holding one <table>.parquet per input")
    p.add_argument("--out", help="write the result as Parquet here")
    p.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    p.add_argument("--lake", help="folder of the stored tables that a load writes to")
    p.add_argument("--list-id", type=int, help="request list to load")
    p.add_argument("--checkpoint-dir", help="folder for checkpoints; on a cluster, one that all machines share")
    p.add_argument("--list", action="store_true", help="list the jobs")
    a = p.parse_args(argv)
    if a.list or not a.job:
        print("\n".join(job_names()))
        return
    if a.job in LOADS:
        if not a.lake:
            p.error(f"{a.job} needs --lake")
        if (a.list_id is None) == (a.job == "load_tickers"):
            p.error("load_tickers needs --list-id, and run_load_requests takes all lists")
    elif a.job not in job_names():
        p.error(f"unknown job {a.job!r}")
    if not a.data_dir:
        p.error("data_dir is required")
    builder = SparkSession.builder.appName(f"finlake-{a.job}")
    if a.checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", a.checkpoint_dir)
    spark = builder.getOrCreate()
    if a.job in LOADS:
        df = load_requests(spark, a.data_dir, a.lake, a.list_id)
    else:
        df = getattr(jobs, a.job)(spark, a.data_dir)
    if a.out:
        df.write.mode("overwrite").parquet(a.out)
    else:
        df.show(a.show, truncate=False)


if __name__ == "__main__":
    main()
