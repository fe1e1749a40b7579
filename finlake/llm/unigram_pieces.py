"""SentencePiece-style unigram encoding and decoding.

A text's blanks become the marker ``▁`` (one more goes in front), and the text is cut into the
pieces with the largest sum of log scores.  Candidate pieces come from a double-array trie over
bytes: from state ``s``, byte ``c`` leads to ``base[s] + c`` if ``check`` there names ``s``.
A character that no piece covers is written as its bytes.

Pieces never reach over a blank, so each marked word is cut once and its ids are remembered;
all new words of a batch go through the trie and the Viterbi search side by side in numpy.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from finlake.llm.word_cache import PartCodes, ragged_index

MARK = "▁"
WORDS = re.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+")
UNKNOWN_PENALTY = 10.0


class DoubleArray:
    """A trie over byte strings; ``value`` holds a key's number at its last state, else -1."""

    def __init__(self, keys: list[bytes]):
        self.base, self.check, self.value = (np.full(1 << 16, x, np.int32) for x in (0, -1, -1))
        children: dict[bytes, list[int]] = {}
        for key in {k[:i] for k in keys for i in range(1, len(k) + 1)}:
            children.setdefault(key[:-1], []).append(key[-1])
        numbers, state = {k: i for i, k in enumerate(keys)}, {b"": 0}
        self.check[0] = 0
        gap = room = 1  # an only child takes the next gap; siblings search on from where the last ones went
        for prefix in sorted(children, key=lambda p: (len(p), p)):
            own = np.array(sorted(children[prefix]))
            at = gap if len(own) == 1 else room
            at = max(at, int(own[0]) + 1)
            while (self.check[at - own[0] + own] >= 0).any():
                at += 1
                self._grow(at)
            if len(own) == 1:
                gap = max(gap, at)
            else:
                room = at
            base = at - int(own[0])
            self.base[state[prefix]] = base
            self.check[base + own] = state[prefix]
            for c in own.tolist():
                key = prefix + bytes([c])
                state[key] = base + c
                self.value[base + c] = numbers.get(key, -1)
            self._grow(max(gap, room))
        self.longest = max(map(len, keys), default=0)


    def _grow(self, at: int) -> None:
        """Keep room for any byte after state ``at``."""
        if at + 1024 > len(self.check):
            self.base, self.check, self.value = (np.concatenate([a, np.full(len(a), x, np.int32)])
                                                 for a, x in ((self.base, 0), (self.check, -1), (self.value, -1)))


class UnigramPieces:
    """Pieces with log scores, and the ids of the 256 bytes."""

    def __init__(self, pieces: list[str], scores: list[float], ids: list[int], byte_ids: list[int]):
        if any(MARK in p.lstrip(MARK) for p in pieces):
            raise ValueError("a piece reaches over a blank")
        self.trie = DoubleArray([p.encode() for p in pieces])
        self.scores, self.ids, self.byte_ids = np.array(scores), np.array(ids, np.int32), np.array(byte_ids, np.int32)
        self.unknown = float(self.scores.min(initial=0)) - UNKNOWN_PENALTY
        spelled = {**{i: p.replace(MARK, " ").encode() for i, p in zip(ids, pieces, strict=True)},
                   **{i: bytes([b]) for b, i in enumerate(byte_ids)}}
        table = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        self.spelled = np.frombuffer(b"".join(table), np.uint8)
        self.spelled_lengths = np.array([len(t) for t in table])
        self.spelled_starts = np.cumsum(self.spelled_lengths) - self.spelled_lengths

    @classmethod
    def from_file(cls, path: str) -> UnigramPieces:
        """Pieces of a SentencePiece file whose scores rank them (0, -1, -2, ...).

        A piece's log score is that of its rank under Zipf's law.
        """
        model = SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        plain = [i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        weights = 1 / (1 - np.array([model.get_score(i) for i in plain]))
        return cls([model.id_to_piece(i) for i in plain], np.log(weights / weights.sum()).tolist(), plain,
                   [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])

    def cut(self, words: list[str]) -> list[np.ndarray]:
        """The best ids of each marked word."""
        raw = [w.encode("utf-8", "replace") for w in words]
        order = sorted(range(len(raw)), key=lambda i: len(raw[i]))
        out: list[np.ndarray] = [np.empty(0, np.int32)] * len(raw)
        for i in range(0, len(order), 20_000):
            own = order[i:i + 20_000]
            for k, ids in zip(own, self._cut_equal([raw[k] for k in own]), strict=True):
                out[k] = ids
        return out

    def _cut_equal(self, raw: list[bytes]) -> list[np.ndarray]:
        trie, n, longest = self.trie, len(raw), max(map(len, raw))
        sizes = np.array([len(r) for r in raw])
        text = np.zeros((n, longest + 1), np.uint8)
        text[np.arange(longest + 1) < sizes[:, None]] = np.frombuffer(b"".join(raw), np.uint8)
        best = np.full((n, longest + 1), -np.inf)
        best[:, 0] = 0
        piece, came = np.full((n, longest + 1), -1, np.int32), np.zeros((n, longest + 1), np.int32)
        for t in range(longest):
            rows = np.flatnonzero((sizes > t) & (best[:, t] > -np.inf))
            lead = text[rows, t]
            width = 1 + (lead >= 0xC0).astype(np.int64) + (lead >= 0xE0) + (lead >= 0xF0)
            alone = np.ones(n, bool)  # no piece is exactly this character
            size_of, score = np.zeros(n, np.int64), best[:, t]
            size_of[rows] = width
            live, state = rows, np.zeros(len(rows), np.int32)
            for k in range(trie.longest):
                step = trie.base[state] + text[live, t + k]
                good = (trie.check[step] == state) & (sizes[live] > t + k)
                live, state = live[good], step[good]
                if not len(live):
                    break
                value = trie.value[state]
                ends = value >= 0
                at, value = live[ends], value[ends]
                alone[at[size_of[at] == k + 1]] = False
                total = score[at] + self.scores[value]
                better = total > best[at, t + k + 1]
                at = at[better]
                best[at, t + k + 1], piece[at, t + k + 1], came[at, t + k + 1] = total[better], value[better], t
            at = rows[alone[rows]]
            to = t + size_of[at]
            better = score[at] + self.unknown > best[at, to]
            at, to = at[better], to[better]
            best[at, to], piece[at, to], came[at, to] = score[at] + self.unknown, -1, t
        out = []
        for row, data in enumerate(raw):
            ids, end = [], len(data)
            back, pieces = came[row], piece[row]
            while end:
                start = int(back[end])
                ids += [int(self.ids[pieces[end]])] if pieces[end] >= 0 else self.byte_ids[list(data[start:end])][::-1].tolist()
                end = start
            out.append(np.array(ids[::-1], np.int32))
        return out

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """Texts from the ids of several texts in a row; markers become blanks, the first goes."""
        lengths = self.spelled_lengths[ids]
        data = self.spelled[ragged_index(self.spelled_starts[ids], lengths)].tobytes()
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)])]
        return [data[a:b].decode("utf-8", "replace")[1:] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]


class PieceEncoder:
    """Encode texts, cutting each distinct word once; at ``max_words`` words it starts afresh."""

    def __init__(self, pieces: UnigramPieces, max_words: int = 600_000):
        self.pieces, self.max_words = pieces, max_words
        self._clear()

    def _clear(self) -> None:
        self.codes, self.flat = PartCodes(), np.empty(0, np.int32)
        self.starts = self.lengths = np.empty(0, np.int64)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in one array, and the number of ids of each (null or empty: 0)."""
        if len(self.codes) > self.max_words:
            self._clear()
        words = [WORDS.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        n_words = np.array([len(own) for own in words], np.int64)
        codes = np.fromiter(map(self.codes.__getitem__, chain.from_iterable(words)), np.int64, int(n_words.sum()))
        new, self.codes.new = self.codes.new, []
        if new:
            ids = self.pieces.cut(new)
            lengths = np.array([len(x) for x in ids], np.int64)
            self.starts = np.concatenate([self.starts, len(self.flat) + np.cumsum(lengths) - lengths])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.flat = np.concatenate([self.flat, *ids])
        lengths = self.lengths[codes]
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(n_words)])]
        return self.flat[ragged_index(self.starts[codes], lengths)], np.diff(ends)


def encode_documents(docs: DataFrame, pieces: UnigramPieces, *, text_col: str = "text") -> DataFrame:
    """``docs`` with ``piece_ids`` (array) and ``decoded``, the text they spell (same names are replaced).

    A null or empty text has no pieces and decodes to an empty text.  A marker character in a
    text is a blank to the encoder, and decodes as one.
    """
    names = ["piece_ids", "decoded"]
    kept, shared = docs.drop(*names), docs.sparkSession.sparkContext.broadcast(PieceEncoder(pieces))
    at = kept.columns.index(text_col)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value  # a worker's later tasks find the words it has met
        for batch in batches:
            for i in range(0, batch.num_rows, 512):
                some = batch.slice(i, 512)
                ids, counts = encoder.encode(some.column(at).to_pylist())
                offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*some.columns, pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids)),
                                                  pa.array(encoder.pieces.decode(ids, counts), pa.string())], names=[*some.schema.names, *names])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema), "piece_ids array<int>", "decoded string"])
    return kept.mapInArrow(task, schema)


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The piece ids of every document, and whether they spell its text again."""
    pieces = UnigramPieces.from_file(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = encode_documents(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"), pieces)
    return found.select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids",
                        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))
