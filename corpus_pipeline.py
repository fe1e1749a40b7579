"""Turn raw documents into packed training sequences.

``STAGES`` names each stage and its function of ``(spark, docs, data_dir)``.  A stage works on
all that the one before it kept, and every stage but the last returns the columns of documents.
:func:`run` applies them in order; each result is stored in the session's checkpoint folder, so
an executor lost later costs at most one stage's tasks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.lake import checkpoint, without_rows
from finlake.llm import language_id, near_duplicates, packing, quality, secret_scan


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Set ``lang`` to the predicted language; drop texts in none of the languages.

    These are texts without letters, and texts that no language's model codes in fewer bits a
    byte than knowing nothing would take.  Known languages take up to about 6 bits, and other
    scripts about 20.
    """
    model = language_id.train(docs.where(~language_id.held_out()))
    found = language_id.identify(docs, model).where(F.col("lang_pred") != "und")
    found = found.where(F.col("bits_per_byte") < 8)
    return found.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    ratios = quality.likelihood_ratios(docs, quality.trusted_documents(spark, data_dir))
    toxic = quality.toxic_words(docs, quality.toxicity_ratings(spark, data_dir))
    return quality.assess(docs, ratios, toxic).where("kept").select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that with the smallest id.

    Rows are numbered first, so that one row stays of those that share an id or have none.  The
    copies are left out, rather than the others looked up, because they are few: their numbers go
    to where the texts are, and no text is moved.
    """
    rows = checkpoint(docs.withColumn("_row", F.monotonically_increasing_id()))
    groups = near_duplicates.near_duplicates(rows, id_col="_row").select(F.col("doc_id").alias("_row"), F.col("component_id").alias("_group"))
    placed = checkpoint(rows.select("_row", "doc_id").join(groups, "_row"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"].alias("_first")
    several = placed.groupBy("_group").agg(first, F.count("*").alias("_size")).where("_size > 1")
    copies = checkpoint(placed.join(several, "_group").where("_row <> _first").select("_row"))
    return without_rows(rows, copies, "_row").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mask."""
    masked = secret_scan.mask_secrets(secret_scan.find_secrets(docs))
    return masked.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of up to 4096 ids, one row for each piece of a document."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", identify_language),
    ("quality", keep_quality),
    ("near duplicates", keep_one_of_each),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of all documents in ``data_dir`` that the stages keep."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = checkpoint(stage(spark, docs, data_dir))
    return docs
