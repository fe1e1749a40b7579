"""A lake of stored tables under one root URI, and lineage checkpoints.

Tables live at ``<root>/<name>`` in a file format (Parquet by default).  Large keyed
tables are partitioned by ``ticker``; small dimension tables are written as a fixed
number of files.  Writes are plain ``DataFrameWriter`` calls: append, overwrite, and
dynamic partition overwrite, which replaces only the ticker partitions present in the
written rows.

:func:`checkpoint` cuts a DataFrame's lineage by writing it as a table in the session's
checkpoint folder (``spark.checkpoint.dir``, which on a cluster names shared storage).  Jobs use it
to fix a decision ("which tickers are pending") before they write to the tables that
decision was read from, and to materialise rows before replacing the files they came
from.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from finlake.schemas import TABLES, conform, table_ddl


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, from ``spark.checkpoint.dir`` if not yet applied."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the checkpoint folder and read it back.

    This cuts the lineage like ``DataFrame.checkpoint``, but the rows are stored columnar
    and compressed, so later steps read only the columns they use (with filter pushdown)
    instead of deserialising whole rows.  The files live on the shared checkpoint
    storage, so the loss of an executor loses nothing.
    """
    return _stored(df, df.write)


#: Documents that a writer, or a reader, holds at once.  Each may take about a megabyte.
DOCUMENTS_PER_GROUP = 16


def document_writer(df: DataFrame) -> DataFrameWriter:
    """A writer of Parquet files for rows that hold whole documents, in small row groups.

    Parquet buffers a row group of at least 100 rows, and Spark reads up to 4,096 rows of a group at once.  For
    documents that is hundreds of megabytes a task.
    """
    return df.write.option("parquet.block.row.count.limit", DOCUMENTS_PER_GROUP)


def checkpoint_documents(df: DataFrame) -> DataFrame:
    """:func:`checkpoint` for rows that hold whole documents."""
    return _stored(df, document_writer(df))


def _stored(df: DataFrame, writer: DataFrameWriter) -> DataFrame:
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/finlake-table-{uuid.uuid4().hex}"
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def scratch_root(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint folder for a job's own output tables."""
    return f"{checkpoint_dir(spark).rstrip('/')}/finlake-{purpose}-{uuid.uuid4().hex}"


#: Ids that are sent to every executor at most, some 60 MB; more are joined by exchanging both sides.
BROADCAST_IDS = 2_000_000


def without_rows(df: DataFrame, stored_ids: DataFrame, key: str) -> DataFrame:
    """``df`` without the rows whose ``key`` a stored table of ids holds, and without exchanging ``df`` if the ids are few."""
    return df.join(F.broadcast(stored_ids) if stored_ids.count() <= BROADCAST_IDS else stored_ids, key, "left_anti")


ROWS_PER_TASK = 500_000


def tasks_for(*stored: DataFrame) -> int:
    """How many tasks to deal the rows of stored tables to, so that a task's share does not grow with them.

    As many as the session's shuffles have, or more where these would get over ``ROWS_PER_TASK`` rows each.
    Counting a stored table reads only the footers of its files.
    """
    shuffles = int(stored[0].sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffles, -(-sum(df.count() for df in stored) // ROWS_PER_TASK))


class Lake:
    """Stored tables under ``root``, read and written with their declared schemas."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str) -> DataFrame:
        """The stored table with declared column order and types (see ``scan_table``)."""
        df = self.spark.read.format(self.fmt).schema(table_ddl(name)).load(self.path(name))
        return df.select(*[F.col(f"`{n}`") for n, _ in TABLES[name][0]])

    def read_if_exists(self, name: str) -> DataFrame | None:
        """The stored table, or ``None`` if never written; its folders are listed once."""
        try:
            return self.read(name)
        except AnalysisException:
            return None

    def exists(self, name: str) -> bool:
        return self.read_if_exists(name) is not None

    def read_or_empty(self, name: str) -> DataFrame:
        """The stored table, or an empty one with the declared schema if never written."""
        stored = self.read_if_exists(name)
        if stored is not None:
            return stored
        from finlake.schemas import table_schema
        return self.spark.createDataFrame([], table_schema(name))

    # -- writes ---------------------------------------------------------------------------

    def write_table(self, df: DataFrame, name: str, mode: str = "overwrite") -> None:
        """Unpartitioned write in the given save mode (``overwrite`` or ``append``)."""
        conform(df, name).write.format(self.fmt).mode(mode).save(self.path(name))

    def append_new(self, df: DataFrame, name: str, keys: list[str]) -> None:
        """Append only rows whose ``keys`` the table does not hold yet (idempotent appends)."""
        rows = conform(df, name)
        if self.exists(name):
            rows = rows.join(self.read(name).select(*keys).distinct(), keys, "left_anti")
        rows.write.format(self.fmt).mode("append").save(self.path(name))

    def write_compact(self, df: DataFrame, name: str, num_files: int = 1) -> None:
        """Replace a small table with exactly ``num_files`` files (fewer only if rows are fewer)."""
        conform(df, name).repartition(num_files).write.format(self.fmt).mode("overwrite").save(self.path(name))

    def _spread_by_ticker(self, df: DataFrame, name: str) -> DataFrame:
        """Range-partition rows by ticker, splitting a heavy ticker over several tasks.

        The range key is ``(ticker, hash of the row)``: sampled range bounds keep each
        small ticker within one task (one file per partition directory), while a ticker
        holding a large share of the rows spans several ranges and is written in
        parallel instead of by one task.  Larger tables get more ranges, not longer ones.
        """
        part = TABLES[name][1]
        out = conform(df, name)
        spread = F.xxhash64(*[F.col(f"`{c}`") for c in out.columns])
        ranges = out.withColumn("_spread", spread).repartitionByRange(tasks_for(out), F.col(part), F.col("_spread"))
        return ranges.drop("_spread")

    def write_partitioned(self, df: DataFrame, name: str, mode: str = "append") -> None:
        """Append (or overwrite) rows partitioned by ticker, without deduplication."""
        part = TABLES[name][1]
        (self._spread_by_ticker(df, name).write.format(self.fmt).mode(mode)
         .partitionBy(part).save(self.path(name)))

    def overwrite_partitions(self, df: DataFrame, name: str) -> None:
        """Replace exactly the ticker partitions present in ``df``; others are untouched.

        Rows being written must not be computed lazily from the partitions they replace;
        callers checkpoint them first.
        """
        part = TABLES[name][1]
        (self._spread_by_ticker(df, name).write.format(self.fmt).mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(part).save(self.path(name)))

    def replace_partitions(self, df: DataFrame, name: str, tickers: DataFrame) -> None:
        """Make ``df`` all that the partitions of ``tickers`` hold, also of those it has no row for.

        An overwrite leaves partitions without new rows alone, so those are written as
        empty ones.  ``df`` must be stored, as for :meth:`overwrite_partitions`.
        """
        part = TABLES[name][1]
        emptied = tickers.select(part).distinct().join(df.select(part).distinct(), part, "left_anti")
        folders = []
        if not emptied.isEmpty():
            folder = F.regexp_replace(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")), "/[^/]*$", "")
            stored = self.spark.read.format(self.fmt).schema(table_ddl(name)).load(self.path(name))
            stored = stored.select(part, F.url_decode(folder).alias("folder"))
            folders = [r.folder for r in stored.join(emptied, part, "left_semi").select("folder").distinct().collect()]
        self.overwrite_partitions(df, name)
        for folder in folders:
            conform(df, name).drop(part).limit(0).write.format(self.fmt).mode("overwrite").save(folder)
