"""Keyed upserts into ticker-partitioned lake tables.

Parquet has no ``MERGE``, so an upsert is expressed as DataFrame operations: the stored
rows of the touched ticker partitions that no update replaces (a null-safe anti join on
the key), plus every update row, written back with dynamic partition overwrite.  Other
partitions are not rewritten, and the scan is limited to the range of touched tickers.
Rows are dealt out by key to as many tasks as their number asks for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finlake.lake import Lake, checkpoint, tasks_for
from finlake.schemas import KEYS, conform


LISTED_TICKERS = 1000
BUCKETS = 64


class DuplicateKeyError(ValueError):
    """An update batch holds two rows with the same key."""


def check_unique(updates: DataFrame, keys: list[str]) -> None:
    """Raise :class:`DuplicateKeyError` if two rows share a key (null equals null)."""
    dup = updates.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"duplicate update key {dict(dup[0].asDict())}")


def touched_partitions(target: DataFrame, updates: DataFrame, column: str = "ticker") -> DataFrame:
    """Stored rows of the tickers (or values of another ``column``) in ``updates``, reading no other partition while these are few.

    The smallest and the largest ticker limit the scan; ``updates`` is stored, so finding them is cheap.  Up to
    ``LISTED_TICKERS`` tickers are a literal partition filter too.  More are broadcast, as joining by ticker would
    send all rows of a heavy one to one task; they are no more than the partitions, which a scan lists anyway.
    """
    tickers = updates.select(column).where(F.col(column).isNotNull()).distinct()
    low, high = updates.agg(F.min(column), F.max(column)).first()
    if low is None:
        return target.where(F.lit(False))
    within = target.where(F.col(column).between(low, high))
    listed = [r[0] for r in tickers.limit(LISTED_TICKERS + 1).collect()]
    if len(listed) <= LISTED_TICKERS:
        return within.where(F.col(column).isin(listed))
    return within.join(F.broadcast(tickers), column, "left_semi")


def merge_rows(target: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Stored rows of the touched tickers not replaced by an update, plus all updates.

    Keys are compared as structs, in which null equals null.
    """
    stored, key = touched_partitions(target, updates), F.struct(*keys).alias("_key")
    tasks = tasks_for(stored, updates)
    replaced = updates.select(key).repartition(tasks, "_key")
    kept = stored.select("*", key).repartition(tasks, "_key").join(replaced, "_key", "left_anti").drop("_key")
    return kept.unionByName(updates)


def upsert(lake: Lake, name: str, updates: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Merge ``updates`` into the lake table ``name`` on ``keys``; return the merged table.

    Fails, writing nothing, when two updates share a key.  Every stored row whose key
    matches an update is replaced by that one update row; stored rows of tickers without
    updates stay as they are (repeats included).  An empty update set changes nothing, a
    missing table is created, and merging the same updates twice gives the same table.
    """
    keys = keys or KEYS[name]
    # Materialise the batch once: the key check and the merge then read the same rows
    # without decoding the payloads behind them twice.
    updates = checkpoint(conform(updates, name))
    check_unique(updates, keys)
    stored = lake.read_if_exists(name)
    if stored is None:
        lake.write_partitioned(updates, name, mode="overwrite")
        return lake.read(name)
    merged = checkpoint(merge_rows(stored, updates, keys))
    lake.overwrite_partitions(merged, name)
    return lake.read(name)


def upsert_together(lake: Lake, updates: dict[str, DataFrame]) -> None:
    """Merge updates into several lake tables, as :func:`upsert` does for one.

    Nothing is written unless the updates of *all* tables have unique keys, and every merged table is
    computed before the first one is replaced.  Tables are replaced in the order given, each whole partition
    at once; a run that stops between two of them is mended by running it again.  ``updates`` must be
    stored and have the tables' columns.
    """
    for name, rows in updates.items():
        check_unique(rows, KEYS[name])
    merged = {name: checkpoint(merge_rows(lake.read_or_empty(name), rows, KEYS[name])) for name, rows in updates.items()}
    for name, rows in merged.items():
        lake.overwrite_partitions(rows, name)


def upsert_newest(lake: Lake, name: str, rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Merge ``rows`` into ``name`` keeping, per key, the row greatest in ``order``.

    Unlike :func:`upsert` (the update always wins), the winner is decided by the data
    (for example the newest fetch), so rows may arrive in any order and replaying a
    batch changes nothing.  Returns the current row of each key in ``rows``.  Only the
    touched buckets of tickers are read and rewritten; the grouping key includes more than
    the ticker, so a heavy ticker spreads over many groups.
    """
    rows = checkpoint(conform(rows.withColumn("bucket", F.pmod(F.xxhash64("ticker"), F.lit(BUCKETS))), name))
    cols = rows.columns
    stored = lake.read_if_exists(name)
    arrived = rows.withColumn("_arrived", F.lit(True))
    if stored is not None:
        touched = touched_partitions(stored, rows, "bucket")
        arrived = touched.withColumn("_arrived", F.lit(False)).unionByName(arrived)
    tasks = tasks_for(rows) if stored is None else tasks_for(touched, rows)
    newest = arrived.repartition(tasks, *keys).groupBy(*keys).agg(
        F.max_by(F.struct(*cols), F.struct(*order)).alias("_r"), F.max("_arrived").alias("_arrived"))
    merged = checkpoint(newest.select("_r.*", "_arrived"))
    if stored is None:
        lake.write_partitioned(merged, name, mode="overwrite")
    else:
        lake.overwrite_partitions(merged, name)
    return merged.where("_arrived").drop("_arrived")
