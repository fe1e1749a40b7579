"""Building blocks shared by the analytic operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finlake.functions.dates import date_key_to_date
from finlake.lake import checkpoint


def null_safe_join_condition(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """``left.k <=> right.k`` for every key: null matches null."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def valid_prices(prices: DataFrame) -> DataFrame:
    """Price rows with a non-null, non-NaN close and a valid ``yyyyMMdd`` key.

    Adds ``day`` (DATE).
    """
    return (prices.withColumn("day", date_key_to_date("yearMonthDay"))
                  .where(F.col("day").isNotNull() & F.col("adjClose").isNotNull() & ~F.isnan("adjClose")))


def day_prices(prices: DataFrame, how: str = "mean") -> DataFrame:
    """One row per ticker and trading day: ``ticker, day, yearMonthDay, price``.

    A day's price is the mean (or the largest, ``how='max'``) of its valid rows, so stored
    repeats collapse.  The grouping runs with partial aggregation, and the result has at
    most one row per ticker and calendar day, which bounds every per-ticker window that
    runs on it by the length of the calendar rather than by the data volume.
    """
    agg = F.avg("adjClose") if how == "mean" else F.max("adjClose")
    return (valid_prices(prices).groupBy("ticker", "day")
            .agg(agg.alias("price"))
            .withColumn("yearMonthDay", F.date_format("day", "yyyyMMdd")))


def asof_lookup(keys: DataFrame, series: DataFrame, value_cols: list[str]) -> DataFrame:
    """For each distinct ``(ticker, day)`` key, the latest series row on or before it.

    ``keys`` has ``ticker, day``; ``series`` has ``ticker, day`` and ``value_cols`` with at
    most one row per ticker and day.  Returns ``ticker, day, src_day`` and the value
    columns of the matched series row (nulls when none).  Keys are reduced to distinct
    days per ticker first, so the per-ticker window is bounded by the calendar; callers
    equi-join the result back onto their (possibly skewed) rows on ``(ticker, day)``.
    """
    s = series.select("ticker", "day", F.lit(0).alias("_k"),
                      F.struct(F.col("day").alias("src_day"), *value_cols).alias("_v"))
    k = keys.select("ticker", "day").distinct().select(
        "ticker", "day", F.lit(1).alias("_k"), F.lit(None).cast(s.schema["_v"].dataType).alias("_v"))
    w = Window.partitionBy("ticker").orderBy("day", "_k").rowsBetween(Window.unboundedPreceding, 0)
    matched = (s.unionByName(k)
                .withColumn("_m", F.last("_v", ignorenulls=True).over(w))
                .where(F.col("_k") == 1))
    return matched.select("ticker", "day", F.col("_m.src_day").alias("src_day"),
                          *[F.col("_m")[c].alias(c) for c in value_cols])


def ranked(df: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``df`` with each row's exact ``rank`` (from 1) by ``order`` within its group, and the group's ``size``.

    Rows are range-partitioned by group and order, so a large group is sorted by many tasks; a row's rank
    is its place in its partition plus the group's rows in earlier partitions.  ``order`` must tell
    rows apart.
    """
    dealt = df.repartitionByRange(group, *order).withColumn("_part", F.spark_partition_id())
    dealt = checkpoint(dealt)  # fixes which partition a row is in
    sizes = dealt.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_n"))
    parts = Window.partitionBy(group)
    before = F.coalesce(F.sum("_n").over(parts.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = sizes.select(group, "_part", before.alias("_before"), F.sum("_n").over(parts).alias("size"))
    placed = dealt.withColumn("_place", F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order)))
    return placed.join(offsets, [group, "_part"]).withColumn("rank", F.col("_before") + F.col("_place")).drop(
        "_part", "_before", "_place")
