"""Byte-level BPE: encode whole texts to token ids, and decode ids to the bytes they stand for.

Texts are first split into *slices* (a word with its blank, a number, punctuation, white space, an
ending such as ``'re``), and pairs of bytes merge only inside a slice.  No regular expression runs:

1. **Classes.**  One table lookup gives the class of every character; a look at the next one or two
   characters tells apart white space that ends a run, and apostrophes that open an ending.
2. **Scan.**  A class maps the state before a character (in a word, in a number, ...) to the state
   after it.  Such functions combine associatively, and only 15 different ones arise, so a
   table of their combinations lets numpy scan thousands of stretches of text at once.
3. **Merge.**  A slice's ids are worked out once and remembered; most slices of a text are known.

Every id keeps the offset of its first byte in the text, so any run of ids can be decoded, and
placed in the text, without the ids before it.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import product

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from finlake.llm.word_cache import PartCache, ragged_index

#: Classes of characters; those after OTHER depend on what follows the character.
LETTER, NUMBER, OTHER, SPACE, LAST_BLANK, LAST_SPACE, SHORT_ENDING, LONG_ENDING, TEXT_END = range(9)
#: States: what the last character belongs to.  After a joining blank the next character goes on with its slice.
FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_SPACE, JOINING, TWO_LEFT, ONE_LEFT = range(8)

_OPENS = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHERS, SPACE: IN_SPACE, LAST_BLANK: JOINING, LAST_SPACE: FRESH,
          SHORT_ENDING: ONE_LEFT, LONG_ENDING: TWO_LEFT, TEXT_END: FRESH}
_GOES_ON = {(IN_SPACE, SPACE): IN_SPACE, (IN_LETTERS, LETTER): IN_LETTERS, (IN_NUMBERS, NUMBER): IN_NUMBERS,
            (JOINING, LETTER): IN_LETTERS, (JOINING, NUMBER): IN_NUMBERS,
            **{(state, mark): IN_OTHERS for state in (IN_OTHERS, JOINING) for mark in (OTHER, SHORT_ENDING, LONG_ENDING)},
            (TWO_LEFT, LETTER): ONE_LEFT, (ONE_LEFT, LETTER): FRESH}

#: Whether a character of a class opens a slice, given the state before it.
STARTS = np.array([[(state, c) not in _GOES_ON for state in range(8)] for c in range(9)])
SCAN_WIDTH = 512
#: Slices of more bytes, such as long runs of one letter, are merged one by one.
LONG_SLICE = 100
NEVER = 1 << 40


def _combinations() -> tuple[np.ndarray, np.ndarray]:
    """All functions from state to state that runs of classes give, and the number of each pair's combination.

    The first nine are those of the classes.
    """
    known = [tuple(_GOES_ON.get((state, c), _OPENS[c]) for state in range(8)) for c in range(9)]
    number = {f: i for i, f in reversed(list(enumerate(known)))}
    table: dict[tuple[int, int], int] = {}
    done = 0
    while done < len(known):
        done = len(known)
        for i, j in product(range(done), repeat=2):
            if (i, j) not in table:
                both = tuple(known[j][state] for state in known[i])
                if both not in number:
                    number[both] = len(known)
                    known.append(both)
                table[i, j] = number[both]
    combined = np.array([[table[i, j] for j in range(done)] for i in range(done)], np.uint8)
    return np.array(known, np.uint8), combined


FUNCTIONS, COMBINED = _combinations()


def states_before(functions: np.ndarray, first: int = FRESH) -> np.ndarray:
    """The state before each of ``functions`` (their numbers), from the state ``first`` on."""
    n = len(functions)
    if n <= SCAN_WIDTH:
        out, state = np.empty(n, np.uint8), first
        for i, f in enumerate(functions.tolist()):
            out[i] = state
            state = FUNCTIONS[f, state]
        return out
    rows = -(-n // SCAN_WIDTH)
    padded = np.zeros(rows * SCAN_WIDTH, np.uint8)
    padded[:n] = functions
    columns = padded.reshape(rows, SCAN_WIDTH).T.copy()
    flat, width = COMBINED.ravel(), len(COMBINED)
    upto = np.empty_like(columns)
    upto[0] = columns[0]
    for i in range(1, SCAN_WIDTH):
        upto[i] = flat[upto[i - 1].astype(np.int32) * width + columns[i]]
    entry = states_before(upto[-1], first)
    out = np.empty_like(columns)
    out[0] = entry
    out[1:] = FUNCTIONS.ravel()[upto[:-1].astype(np.int32) * 8 + entry]
    return out.T.ravel()[:n]


def character_classes() -> np.ndarray:
    """LETTER, NUMBER, SPACE or OTHER for every code point, as the tokenizer library's own patterns have it.

    Libraries differ in the Unicode version they know, so the library whose ids are wanted is asked.
    """
    points = np.array([c for c in range(0x110000) if not 0xD800 <= c < 0xE000], "<u4")
    text, single = points.tobytes().decode("utf-32-le"), {bytes([i]): i for i in range(256)}
    classes = np.full(0x110000, OTHER, np.uint8)
    for pattern, value in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\s+", SPACE)):
        found = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=single, special_tokens={}).encode_ordinary(text)
        classes[np.frombuffer(bytes(found).decode().encode("utf-32-le"), "<u4")] = value
    return classes


def slice_starts(text: str, ends: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the slices of several texts start in ``text``, which holds them in a row: in characters and in bytes.

    ``ends``: the places of the extra character that follows each text; these count as starts too.
    """
    points = np.frombuffer((text + "\n\n").encode("utf-32-le", "surrogatepass"), "<u4")
    kinds = classes[points]
    kinds[ends] = TEXT_END
    kinds[-2:] = TEXT_END
    visible = kinds[1:] <= OTHER
    out = kinds[:-2].copy()
    last = (out == SPACE) & visible[:-1]
    out[last] = np.where(points[:-2][last] == 32, LAST_BLANK, LAST_SPACE)
    quotes = np.flatnonzero(points[:-2] == 39)
    one, two = points[quotes + 1], points[quotes + 2]
    out[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT_ENDING
    for pair in ("re", "ve", "ll"):
        out[quotes[(one == ord(pair[0])) & (two == ord(pair[1]))]] = LONG_ENDING
    starts = np.flatnonzero(STARTS.ravel()[out.astype(np.int32) * 8 + states_before(out)])
    longer = np.zeros(len(points), np.int64)
    for limit in (0x7F, 0x7FF, 0xFFFF):
        longer[1:] += points[:-1] > limit
    return starts, starts + np.cumsum(longer)[starts]


def merge_long(part: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one slice, in time proportional to ``n log n``, by a heap of pairs and links to neighbours."""
    n = len(part)
    after, before = list(range(1, n + 1)), list(range(-1, n))
    current = [ranks.get(part[i:i + 2]) if i < n - 1 else None for i in range(n)]
    heap = [(r, i) for i, r in enumerate(current) if r is not None]
    heapify(heap)
    while heap:
        rank, i = heappop(heap)
        if current[i] != rank:
            continue
        gone = after[i]
        after[i], current[gone] = after[gone], None
        before[after[i]] = i
        for k in (before[i], i):
            if k >= 0:
                current[k] = ranks.get(part[k:after[after[k]]]) if after[k] < n else None
                if current[k] is not None:
                    heappush(heap, (current[k], k))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[part[i:after[i]]])
        i = after[i]
    return ids


class BytePairs:
    """A byte-level vocabulary (each token's bytes and rank, which is its id), with the ids of up to ``max_slices`` slices met so far."""

    def __init__(self, ranks: dict[bytes, int], max_slices: int = 150_000):
        self.ranks, self.cache = ranks, PartCache(self._encode_slices, max_slices)
        self.classes = character_classes()
        spelled = {i: s for s, i in ranks.items()}
        spelled = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        self.lengths = np.array([len(s) for s in spelled], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.spelled = np.frombuffer(b"".join(spelled), np.uint8)
        # Two neighbours and what they merge to, for all pairs that spell a token.
        pairs = sorted((ranks[s[:i]] * len(spelled) + ranks[s[i:]], rank) for s, rank in ranks.items()
                       for i in range(1, len(s)) if s[:i] in ranks and s[i:] in ranks)
        self.pairs, self.merged = (np.array(x, np.int64) for x in zip((-1, NEVER), *pairs, strict=True))
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)])
        self.byte_pairs = self._merges_to(self.byte_ids[:, None], self.byte_ids)

    @classmethod
    def from_file(cls, path: str, **options) -> BytePairs:
        """Read a file with a token in base64 and its rank on each line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}, **options)

    @classmethod
    def from_tokenizer(cls, path: str, **options) -> BytePairs:
        """Read a byte-level vocabulary from a file of the ``tokenizers`` library, without its special tokens.

        That library spells the bytes of a token as visible characters: itself for a visible byte, and for the
        others the characters from code point 256 on.
        """
        tokenizer = Tokenizer.from_file(path)
        if not isinstance(tokenizer.pre_tokenizer, ByteLevel) or tokenizer.normalizer is not None:
            raise ValueError(f"{path} is not a plain byte-level vocabulary")
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in visible]
        of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
        tokens = tokenizer.get_vocab(with_added_tokens=False)
        special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
        return cls({bytes(map(of.__getitem__, token)): i for token, i in tokens.items() if token not in special}, **options)

    def _merges_to(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the token that each pair of ids spells, or NEVER."""
        wanted = left * len(self.lengths) + right
        at = np.searchsorted(self.pairs, wanted, "right") - 1
        return np.where((self.pairs[at] == wanted) & (right >= 0), self.merged[at], NEVER)

    def _merge_equal(self, parts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Merge slices of about the same length side by side, one pair of each slice at a time.

        A slice merges its pair of lowest rank, the leftmost one of equals.  Yields places in
        ``parts``, how many ids each has, and these ids in a row.
        """
        sizes = np.array([len(p) for p in parts])
        inside = np.arange(sizes.max()) < sizes[:, None]
        text = np.zeros(inside.shape, np.uint8)
        text[inside] = np.frombuffer(b"".join(parts), np.uint8)
        ids = np.where(inside, self.byte_ids[text], -1)
        ranks = np.where(inside[:, 1:], self.byte_pairs[text[:, :-1], text[:, 1:]], NEVER)
        places = np.arange(len(parts))
        while len(places):
            best = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(places), np.int64)
            lowest = ranks[np.arange(len(places)), best] if ranks.shape[1] else np.full(len(places), NEVER)
            done = lowest == NEVER
            if done.any():
                held = ids[done]
                yield places[done], (held >= 0).sum(axis=1), held[held >= 0]
                places, ids, ranks, best, lowest = (x[~done] for x in (places, ids, ranks, best, lowest))
            rows, (n, width) = np.arange(len(places)), ids.shape
            ids[rows, best] = lowest
            kept = np.ones((n, width), bool)
            kept[rows, best + 1] = False
            ids = ids[kept].reshape(n, width - 1)
            kept = np.ones((n, width - 1), bool)
            kept[rows, best] = False
            ranks = ranks[kept].reshape(n, width - 2)
            for at in (best - 1, best):
                some = np.flatnonzero((at >= 0) & (at < width - 2))
                at = at[some]
                ranks[some, at] = self._merges_to(ids[some, at], ids[some, at + 1])

    def _encode_slices(self, new: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        first, count, ids, n = np.zeros(len(new), np.int64), np.zeros(len(new), np.int64), [], 0

        def add(places: np.ndarray, sizes: np.ndarray, found: np.ndarray) -> None:
            nonlocal n
            count[places], first[places] = sizes, n + np.cumsum(sizes) - sizes
            ids.append(found)
            n += len(found)

        whole = np.array([self.ranks.get(part, -1) for part in new])  # a slice that is a token stays one
        known = np.flatnonzero(whole >= 0)
        add(known, np.ones(len(known), np.int64), whole[known])
        rest = np.flatnonzero(whole < 0)
        sizes = np.array([len(new[i]) for i in rest.tolist()], np.int64)
        rest = rest[np.argsort(sizes, kind="stable")]
        n_short = int((sizes <= LONG_SLICE).sum())
        for i in range(0, n_short, 4096):
            own = rest[i:min(i + 4096, n_short)]
            for places, sizes, found in self._merge_equal([new[k] for k in own.tolist()]):
                add(own[places], sizes, found)
        for i in rest[n_short:].tolist():
            found = np.array(merge_long(new[i], self.ranks))
            add(np.array([i]), np.array([len(found)]), found)
        return first, count, np.concatenate(ids)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in one array, and the number of ids of each text (null or empty: 0)."""
        self.cache.trim()
        text = "".join(f"{t or ''}\n" for t in texts)
        ends = np.cumsum([len(t or "") + 1 for t in texts]) - 1
        data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
        starts, cuts = slice_starts(text, ends, self.classes)
        # A byte that UTF-8 never has goes before each slice, and the text is split there.
        marked = np.full(len(data) + len(cuts), 0xFF, np.uint8)
        inside = np.ones(len(marked), bool)
        inside[cuts + np.arange(len(cuts))] = False
        marked[inside] = data
        codes = self.cache.look_up(marked.tobytes().split(b"\xff")[1:], len(starts))
        closing = np.searchsorted(starts, ends)
        counts = self.cache.count[codes]
        counts[closing] = 0  # the extra characters between texts
        return self.cache.gather(codes, counts), np.diff(np.cumsum(counts)[closing], prepend=0)

    def offsets(self, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """For the ids of several texts in a row, the place of each id's first byte in its text."""
        ends = np.cumsum(self.lengths[ids])
        starts = ends - self.lengths[ids]
        first = np.cumsum(counts) - counts
        return starts - np.repeat(starts[np.minimum(first, max(0, len(ids) - 1))] if len(ids) else first, counts)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
        """The bytes that the ids of each of several texts in a row stand for."""
        data = self.spelled[ragged_index(self.starts[ids], self.lengths[ids])].tobytes()
        cuts = np.concatenate([[0], np.cumsum(self.lengths[ids])])[np.concatenate([[0], np.cumsum(counts)])].tolist()
        return [data[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def encode_documents(docs: DataFrame, pairs: BytePairs, *, text_col: str = "text", batch_chars: int = 1_000_000) -> DataFrame:
    """``docs`` without its texts, with ``token_ids``, ``token_offsets`` and ``decoded`` (same names are replaced).

    ``token_ids`` (little-endian unsigned 32-bit integers) are those of the whole text,
    ``token_offsets`` (64-bit ones) the place of each id's first byte in the text's UTF-8 form, and
    ``decoded`` the bytes that the ids stand for.  All three are empty for a null or empty text.
    Repeated rows and rows without an id are encoded like any other.  Texts are taken together up to
    ``batch_chars`` characters, which bounds the memory of a task by that and its longest text.
    """
    names = ["token_ids", "token_offsets", "decoded"]
    rows = docs.select(*[c for c in docs.columns if c not in (text_col, *names)], F.col(text_col).alias("decoded"))
    shared = docs.sparkSession.sparkContext.broadcast(pairs)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value  # a worker's later tasks find the slices it has met
        for batch in batches:
            start = 0
            texts = batch.column(batch.num_columns - 1)
            sizes = np.cumsum([0, *(len(t) + 1 if t else 1 for t in texts.to_pylist())])
            while start < batch.num_rows:
                stop = max(start + 1, int(np.searchsorted(sizes, sizes[start] + batch_chars, "right")) - 1)
                some = batch.slice(start, stop - start)
                ids, counts = known.encode(some.column(some.num_columns - 1).to_pylist())
                cuts = np.concatenate([[0], np.cumsum(counts)]).tolist()
                told = [ids.astype("<u4"), known.offsets(ids, counts).astype("<i8")]
                told = [[x[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)] for x in told]
                told = [pa.array(x, pa.binary()) for x in (*told, known.decode(ids, counts))]
                yield pa.RecordBatch.from_arrays([*some.columns[:-1], *told], names=[*some.schema.names[:-1], *names])
                start = stop

    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[:-1]]
    return rows.mapInArrow(task, ", ".join([*schema, *(f"{n} binary" for n in names)]))


def document_token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids, and of the bytes that these decode to."""
    pairs = BytePairs.from_file(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    found = encode_documents(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"), pairs)
    return found.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
