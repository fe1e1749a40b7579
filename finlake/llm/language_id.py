"""Language identification by prediction by partial matching.

Each language gets a context tree over bytes: how often a byte followed the last ``order``
bytes.  A text's code length under a language is the sum, over its bytes, of the bits that
the frozen counts give the byte after its context; where the context never saw the byte, an
escape is paid and the next shorter context decides.  The language with the shortest code
wins.

The trees of all languages are kept as sorted tables of the byte strings that occur in the
learned texts, with the bits worked out once, so scoring looks up most bytes once.  Bytes of
a script that no language uses pay all their escapes, so such text is dear in every language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.lake import checkpoint
from finlake.llm.batches import in_turn, slices

LETTER = re.compile(r"[^\W\d_]")


def byte_strings(raw: np.ndarray, length: int) -> np.ndarray:
    """The last ``length`` bytes at each position as one number, the latest byte lowest."""
    out = raw.astype(np.int64)
    for k in range(1, length):
        out[k:] |= raw[:-k].astype(np.int64) << 8 * k
    return out


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, sorted, and the sums of their rows of ``counts``."""
    order = np.argsort(keys, kind="stable")
    distinct, first = np.unique(keys[order], return_index=True)
    return distinct, np.add.reduceat(counts[order], first, axis=0)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted number would be in the sorted ``keys``, and whether it is there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class ContextTrees:
    """Bits of each byte after its context, for every language.

    ``strings`` are distinct strings of ``order + 1`` bytes, as :func:`byte_strings` numbers them, and
    ``counts[string, language]`` how often they occur.  Escapes count as one occurrence for each distinct byte
    that the context has seen.
    """

    def __init__(self, languages: list[str], order: int, strings: np.ndarray, counts: np.ndarray):
        self.languages, self.order = languages, order
        self.levels: list[tuple[np.ndarray, ...]] = []  # longest strings first: strings, their bits, contexts, their escapes
        if not languages:
            return
        tables = [_summed(strings, counts)]
        for length in range(order, 0, -1):
            keys, n = tables[-1]
            tables.append(_summed(keys & (1 << 8 * length) - 1, n))
        shorter = None
        for length, (keys, n) in enumerate(reversed(tables), 1):
            contexts, seen = _summed(keys >> 8, np.stack([n, n > 0], axis=1))
            total, kinds = seen[:, 0], seen[:, 1]
            escapes = np.log2((total + kinds) / np.maximum(kinds, 1), out=np.zeros(total.shape), where=total > 0)
            below = 8.0 if shorter is None else shorter[1][np.searchsorted(shorter[0], keys & (1 << 8 * (length - 1)) - 1)]
            at = np.searchsorted(contexts, keys >> 8)
            bits = np.where(n > 0, np.log2(np.maximum(total + kinds, 1)[at] / np.maximum(n, 1)), escapes[at] + below)
            shorter = keys, bits
            self.levels.insert(0, (keys, bits.astype(np.float32), contexts, escapes.astype(np.float32)))

    def bits(self, strings: np.ndarray) -> np.ndarray:
        """Bits of the last byte of each string under each language."""
        out = np.zeros((len(strings), len(self.languages)), np.float32)
        left = np.arange(len(strings))
        for length, (keys, bits, contexts, escapes) in zip(range(self.order + 1, 0, -1), self.levels, strict=True):
            wanted = strings[left] & (1 << 8 * length) - 1
            at, found = _find(keys, wanted)
            out[left[found]] += bits[at[found]]
            left = left[~found]
            at, found = _find(contexts, wanted[~found] >> 8)
            out[left[found]] += escapes[at[found]]
        out[left] += 8
        return out

    def code_lengths(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Bits of each text under each language, and the bytes of each text.

        A text is read in lower case and starts in the context of blanks.
        """
        start = b" " * self.order
        raw = [start + t.lower().encode("utf-8", "replace") for t in texts]
        sizes = np.array([len(r) for r in raw])
        at = np.cumsum(sizes) - sizes
        bits = self.bits(byte_strings(np.frombuffer(b"".join(raw), np.uint8), self.order + 1))
        for k in range(self.order):
            bits[at + k] = 0  # the blanks before the text
        return np.add.reduceat(bits, at, axis=0, dtype=np.float64), sizes - self.order


def train(labelled: DataFrame, *, order: int = 3, per_language: int = 2000,
          id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> ContextTrees:
    """Fit a model on about ``per_language`` texts of each language, chosen by a hash of their id.

    Rows with a null text, language or id are left out; without any other row the model knows no language.  Counting runs on Spark; the
    driver gets one count for each distinct string of ``order + 1`` bytes in the sample.
    """
    rows = labelled.select(F.xxhash64(id_col).alias("h"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"),
                           F.col(id_col).isNotNull().alias("known")).where("known and text is not null and lang is not null")
    sizes = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return ContextTrees([], order, np.empty(0, np.int64), np.empty((0, 0), np.int64))
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, per_language / sizes[k]))])
    kept = checkpoint(rows.where(F.pmod("h", F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003).select("lang", "text"))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_turn(batches):
            langs = np.array([languages.index(x) for x in batch.column(0).to_pylist()])
            texts = batch.column(1).to_pylist()
            for k in np.unique(langs):
                joined = "\n".join(t for t, x in zip(texts, langs, strict=True) if x == k).lower()
                strings = byte_strings(np.frombuffer(joined.encode("utf-8", "replace"), np.uint8), order + 1)
                strings, n = np.unique(strings, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(n), k, np.int32)), pa.array(strings), pa.array(n)],
                                                 names=["lang", "string", "n"])

    found = kept.mapInArrow(task, "lang int, string long, n long").groupBy("lang", "string").agg(F.sum("n").alias("n")).toArrow()
    strings, at = np.unique(found["string"].to_numpy(), return_inverse=True)
    counts = np.zeros((len(strings), len(languages)), np.int64)
    counts[at, found["lang"].to_numpy()] = found["n"].to_numpy()
    if not len(strings):  # only empty texts
        languages = []
    return ContextTrees(languages, order, strings, counts)


def identify(docs: DataFrame, model: ContextTrees, *, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``bits_per_byte`` (columns of these names are replaced).

    ``score`` is the share of the best language in the sum of all languages' probabilities.
    A text that is null or has no letter gets ``und``, score 0 and null bits, as does every text if the model
    knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = ["lang_pred", "score", "bits_per_byte"]
    kept = docs.drop(*names)
    at = kept.columns.index(text_col)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in in_turn(batches):
            for some in slices(batch, at):
                texts = some.column(at).to_pylist()
                spoken = [k for k, t in enumerate(texts) if t and model.languages and LETTER.search(t)]
                lang, score, rate = ["und"] * len(texts), [0.0] * len(texts), [None] * len(texts)
                if spoken:
                    bits, sizes = model.code_lengths([texts[k] for k in spoken])
                    best = bits.argmin(axis=1)
                    least = bits.min(axis=1)
                    share = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(axis=1)
                    for k, b, s, r in zip(spoken, best, share, least / sizes, strict=True):
                        lang[k], score[k], rate[k] = model.languages[b], float(s), float(r)
                yield pa.RecordBatch.from_arrays(
                    [*some.columns, pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(rate, pa.float64())],
                    names=[*some.schema.names, *names])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema), "lang_pred string",
                        "score double", "bits_per_byte double"])
    return kept.mapInArrow(task, schema)


def held_out() -> F.Column:
    """Whether a document is kept from learning: by the crc32 of its id, one in four."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from those not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train(docs.where(~held_out()))
    return identify(docs.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score",
                                                                 "bits_per_byte")
