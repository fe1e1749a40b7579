"""Split documents into shards of limited size by extendible hashing.

A document belongs to the bucket named by the leading bits of its hash.  A bucket that is
over the byte limit splits on its next bit, and only that bucket does; so shards stay as few
and as large as the limit allows, and an oversized one never forces the others to move.  The
directory lists, for every prefix of a fixed number of bits, the bucket it belongs to; it is
built from byte counts per prefix, and documents find their shard by joining it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.lake import checkpoint

HASH_BITS = 64


def _directory(sized: DataFrame, bits: int, spare: int, max_bytes: int) -> DataFrame:
    """``(slot, depth, shard_bytes)`` for each used prefix of ``bits`` bits.

    ``depth`` is the number of leading bits of the slot's bucket: the fewest with which it
    fits ``max_bytes`` or holds one document.  It is null if the bucket is still too large.
    The first ``bits - spare`` bits are known to be too few.
    """
    slots = sized.groupBy(F.expr(f"shiftrightunsigned(hash, {HASH_BITS - bits})").alias("slot")).agg(
        F.sum("n_bytes").alias("b"), F.count("*").alias("n"))
    levels = slots.select("slot", "b", "n", F.explode(F.sequence(F.lit(bits - spare), F.lit(bits))).alias("depth"))
    levels = levels.withColumn("prefix", F.expr(f"shiftrightunsigned(slot, {bits} - depth)"))
    buckets = levels.groupBy("depth", "prefix").agg(F.sum("b").alias("b"), F.sum("n").alias("n"))
    fits = buckets.where((F.col("b") <= max_bytes) | (F.col("n") == 1) | (F.col("depth") == HASH_BITS))
    chosen = levels.select("slot", "depth", "prefix").join(fits, ["depth", "prefix"]).groupBy("slot").agg(
        F.min(F.struct("depth", "b")).alias("own"))
    return slots.select("slot").join(chosen, "slot", "left").select("slot", "own.depth", F.col("own.b").alias("shard_bytes"))


def shard_documents(docs: DataFrame, *, max_bytes: int = 128 << 20, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_bytes``, ``shard`` and ``shard_bytes`` (columns of these names are replaced).

    ``shard`` is the bucket's bits (empty if all documents fit one shard).  Every shard's texts
    have ``max_bytes`` bytes at most, unless one document alone has more.  Repeated rows and
    rows without an id spread like others, as each row is hashed with its own number; the
    numbered rows are stored once, so later steps agree on them.  Null texts have 0 bytes.
    """
    made = ["n_bytes", "shard", "shard_bytes"]
    columns = [c for c in docs.columns if c not in made]
    rows = checkpoint(docs.select(
        F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), F.xxhash64(F.monotonically_increasing_id()).alias("hash"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes")))
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    bits = spare = max(1, (total // max_bytes).bit_length() + 3)
    found, sized = rows.withColumn("depth", F.lit(None).cast("int")).withColumn("shard_bytes", F.lit(None).cast("long")), rows
    while True:
        directory = checkpoint(_directory(sized, bits, spare, max_bytes))
        slot = F.expr(f"shiftrightunsigned(hash, {HASH_BITS - bits})")
        named = directory.select("slot", F.col("depth").alias("d"), F.col("shard_bytes").alias("b"))
        found = found.withColumn("slot", slot).join(named, "slot", "left").withColumn("depth", F.coalesce("depth", "d")).withColumn(
            "shard_bytes", F.coalesce("shard_bytes", "b")).drop("slot", "d", "b")
        full = directory.where("depth is null").select("slot")
        if full.isEmpty():
            break
        sized = sized.withColumn("slot", slot).join(full, "slot", "left_semi").drop("slot")
        spare = min(8, HASH_BITS - bits)
        bits += spare
    shard = F.expr(f"left(lpad(bin(hash), {HASH_BITS}, '0'), depth)")
    return found.select(*[F.col(f"row.`{c}`") for c in columns], "n_bytes", shard.alias("shard"), "shard_bytes")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, its bytes and those of the shard."""
    return shard_documents(spark.read.parquet(f"{data_dir}/documents.parquet")).select("doc_id", "n_bytes", "shard", "shard_bytes")
