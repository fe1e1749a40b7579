"""Reading the input tables of a data folder, and scanning stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.schemas import TABLES, table_ddl


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``name`` (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def scan_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Load a stored table by name, with its declared column order and types.

    The declared schema is passed to the reader, so partition values are read as text
    (``'001'`` keeps its zeros) and the partition column keeps its declared position.
    Files written before a column was added read back with nulls in it.
    """
    path = f"{root.rstrip('/')}/{name}"
    df = spark.read.format(fmt).schema(table_ddl(name)).load(path)
    return df.select(*[F.col(f"`{n}`") for n, _ in TABLES[name][0]])


def sql_by_path(spark: SparkSession, path: str, ticker: str, fmt: str = "parquet") -> DataFrame:
    """Query a stored table by its storage path in SQL, for one ticker (exact match).

    The ticker is bound as a named parameter, never pasted into the SQL text.
    """
    escaped = path.replace("`", "``")
    # Partition values stay text ('001' keeps its zeros) while the statement is analysed;
    # the setting is restored afterwards.
    key = "spark.sql.sources.partitionColumnTypeInference.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        return spark.sql(f"SELECT * FROM {fmt}.`{escaped}` WHERE ticker = :ticker", args={"ticker": ticker})
    finally:
        spark.conf.set(key, before)


def view_name(table: str) -> str:
    """A table's view name: hyphens become underscores (``ticker-sec`` -> ``ticker_sec``)."""
    return table.replace("-", "_")


def register_views(tables: dict[str, DataFrame]) -> list[str]:
    """Expose DataFrames to ad-hoc SQL as temporary views named after their tables.

    Registering again replaces a view of the same name.
    """
    names = []
    for name, df in tables.items():
        v = view_name(name)
        df.createOrReplaceTempView(v)
        names.append(v)
    return names


# The example query over the registered views: each fact with that day's price and the
# link to the filing that reported it.
EXAMPLE_QUERY_SQL = """
SELECT p.ticker, fintype, val, adjclose, fileURL, cf.yearMonthDay
FROM company_facts cf
JOIN stock_prices p ON cf.ticker = p.ticker AND cf.yearMonthDay = p.yearMonthDay
JOIN SEC_filings f ON cf.ticker = f.ticker AND cf.accessionNumber = f.accessionNumber
"""
