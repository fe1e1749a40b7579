"""Quality rules: text statistics, and how much a text reads like a trusted corpus.

The last rule compares two distributions over hashed words and word pairs: that of trusted
documents and that of the whole corpus.  A document's score is the mean, over its words and
pairs, of the log-likelihood ratio of the two; a document below ``min_score`` is dropped.
All documents count towards the corpus distribution.

A few insults vanish in the mean of an ordinary text, so words that mark toxic documents are
learned apart, from the documents that reviewers rated; a text with ``TOXIC_WORDS`` of them is
dropped whatever its score.  The rules are SQL expressions over one row each, so the only
exchanges carry counts per hash bucket or word.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.lake import checkpoint

WORD = r"[^\x20\x09-\x0D]+"
BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Occurrences of a bucket that count as much as what the whole corpus says.
PRIOR_COUNT = 50
#: A word marks toxic documents if so many hold it, and it is so many times as common there as in others.
TOXIC_DOCUMENTS, TOXIC_RATIO = 5, 20
#: Marked words that a text is dropped for.
TOXIC_WORDS = 2


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space, in order (null: none)."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(f"({WORD})"), F.lit(1))


def _buckets(own_words: Column, n_buckets: int) -> Column:
    """Hash buckets of every word and of every word with the next one (the last with none)."""
    single = F.transform(own_words, lambda w: F.pmod(F.xxhash64(w), F.lit(n_buckets)).cast("int"))
    pairs = F.transform(own_words, lambda w, i: F.pmod(F.xxhash64(w, F.get(own_words, i + 1), F.lit(2)), F.lit(n_buckets)).cast("int"))
    return F.concat(single, pairs)


def likelihood_ratios(docs: DataFrame, trusted: DataFrame, *, n_buckets: int = 65536, max_trusted: int = 20_000,
                      id_col: str = "doc_id", text_col: str = "text") -> list[float]:
    """For each bucket, the log of its share in trusted documents over its share in all.

    ``trusted`` names trusted documents by ``id_col``; those ``max_trusted`` with the smallest
    hash of their id are learned from, which bounds the join side that is broadcast.  Both
    distributions get ``PRIOR_COUNT`` more occurrences a bucket, as often trusted as the corpus
    is.  So words seen a few times say little, whichever documents hold them, and a clean
    document that nobody rated scores near zero in a small corpus too.  Without trusted words
    all ratios are zero.
    """
    chosen = (trusted.select(F.col(id_col).alias("trusted_id")).where("trusted_id is not null").distinct()
              .orderBy(F.xxhash64("trusted_id"), "trusted_id").limit(max_trusted))
    rows = docs.select(F.col(id_col).alias("id"), words(F.col(text_col)).alias("words"))
    rows = rows.join(F.broadcast(chosen), rows.id == chosen.trusted_id, "left")
    found = (rows.select(F.col("trusted_id").isNotNull().cast("int").alias("trusted"), F.explode(_buckets(F.col("words"), n_buckets)).alias("bucket"))
             .groupBy("bucket").agg(F.sum("trusted").alias("trusted"), F.count("*").alias("all")).collect())
    ratios, n_trusted, n_all = [0.0] * n_buckets, sum(r["trusted"] for r in found), sum(r["all"] for r in found)
    for r in found if n_trusted else []:
        share = n_trusted / n_all
        ratios[r["bucket"]] = round(math.log((r["trusted"] / share + PRIOR_COUNT) / (r["all"] + PRIOR_COUNT)), 5)
    return ratios


def _plain_words(text: Column) -> Column:
    """The words of a text in lower case, without punctuation."""
    return F.split(F.lower(text), r"[\s\p{Punct}]+")


def toxic_words(docs: DataFrame, ratings: DataFrame, *, max_rated: int = 20_000, id_col: str = "doc_id", text_col: str = "text") -> list[int]:
    """Hashes of the words that mark toxic documents.

    ``ratings`` has ``toxic`` (1 or 0) by ``id_col``.  Of each kind, the ``max_rated`` documents
    with the smallest hash of their id are learned from.  Equal texts count once, so that a text
    with many copies does not mark all of its words.
    """
    rated = ratings.select(F.col(id_col).alias("rated_id"), "toxic").where("rated_id is not null and toxic is not null")
    rated = rated.groupBy("rated_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("rated_id"), "rated_id")
    rated = rated.where("toxic = 1").limit(max_rated).union(rated.where("toxic = 0").limit(max_rated))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    first = rows.join(F.broadcast(rated), rows.id == rated.rated_id).groupBy(F.xxhash64("text"), "toxic").agg(F.min("id").alias("rated_id"))
    first = checkpoint(first.select("rated_id", "toxic"))
    sizes = {r.toxic: r["count"] for r in first.groupBy("toxic").count().collect()}
    held = rows.join(F.broadcast(first), rows.id == first.rated_id).select(
        "toxic", F.explode(F.array_distinct(F.transform(_plain_words(F.col("text")), lambda w: F.xxhash64(w)))).alias("word"))
    counts = held.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("other"))
    common = F.col("toxic") * (sizes.get(0, 0) + 1) >= TOXIC_RATIO * (F.col("other") + 1) * sizes.get(1, 0)
    return [r.word for r in counts.where((F.col("toxic") >= TOXIC_DOCUMENTS) & common).select("word").collect()]


def assess(docs: DataFrame, ratios: list[float], toxic: list[int] | None = None, *, min_score: float = -0.1, text_col: str = "text") -> DataFrame:
    """``docs`` with statistics, ``score``, ``base_failed`` and ``kept`` (same names are replaced).

    ``n_words``; ``word_chars`` (code points in words); ``n_symbols``; ``n_dup_lines`` (lines
    with a word that equal an earlier line); ``n_repeat_words`` (words inside three-word
    windows that the text holds twice or more).  ``base_failed``: under 50 words, or more than
    half of them repeated.  A null or empty text has zeros, a null score, and fails.  A text with
    ``TOXIC_WORDS`` words of ``toxic`` (see :func:`toxic_words`) is not kept.
    """
    text = F.coalesce(F.col("own.text"), F.lit(""))
    weights = F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<double>")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.struct(F.col(text_col).alias("text")).alias("own"),
                       words(F.col(text_col)).alias("words"))
    rows = rows.select("*", F.size("words").cast("long").alias("n_words"), F.transform(
        F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get(F.col("words"), i + 1), F.get(F.col("words"), i + 2))).alias("windows"))
    placed = F.when(F.size(F.array_distinct("windows")) < F.size("windows"),
                    F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    rows = rows.withColumn("placed", F.coalesce(placed, F.array().cast("array<struct<h:bigint,i:int>>")))
    repeated = F.filter("placed", lambda x, k: (x.h == F.get(F.col("placed"), F.greatest(k - 1, F.lit(0))).h) & (k > 0)
                        | F.coalesce(x.h == F.get(F.col("placed"), k + 1).h, F.lit(False)))
    covered = F.aggregate(
        F.sort_array(F.transform(repeated, lambda x: x.i)), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, i: F.struct((a.n + i + 3 - F.greatest(a.end, i)).alias("n"), (i + 3).alias("end")), lambda a: a.n.cast("long"))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    total = F.aggregate(_buckets(F.col("words"), len(ratios)), F.lit(0.0), lambda a, b: a + F.get(weights, b))
    rows = rows.select(
        "row", "n_words", F.char_length(F.translate(text, BLANKS, "")).cast("long").alias("word_chars"),
        (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        lines.alias("lines"), covered.alias("n_repeat_words"),
        (F.size(F.filter(_plain_words(text), lambda w: F.xxhash64(w).isin(toxic))) if toxic else F.lit(0)).alias("n_toxic"),
        F.when(F.col("n_words") > 0, total / (2 * F.col("n_words"))).alias("score"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    made = {"n_words": F.col("n_words"), "word_chars": F.col("word_chars"), "n_symbols": F.col("n_symbols"),
            "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
            "n_repeat_words": F.col("n_repeat_words"), "score": F.col("score"), "base_failed": failed,
            "kept": ~failed & F.coalesce(F.col("score") >= min_score, F.lit(False)) & (F.col("n_toxic") < TOXIC_WORDS)}
    # A caller's filter on the statistics stays behind explode(); pushed below it, it would work
    # out the words of a text again for each of its words.
    found = rows.select("row", F.explode(F.array(F.struct(*[c.alias(k) for k, c in made.items()]))).alias("found"))
    return found.select(*[F.col(f"row.`{c}`") for c in docs.columns if c not in made], "found.*")


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of documents that reviewers rated good and not toxic."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").where("quality = 1 and toxic = 0").select("doc_id")


def toxicity_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents reviewers rated toxic, and which not."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality statistics and verdict of every document, against the rated documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    ratios = likelihood_ratios(docs, trusted_documents(spark, data_dir))
    toxic = toxic_words(docs, toxicity_ratings(spark, data_dir))
    return assess(docs.select("doc_id", "text"), ratios, toxic).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")
