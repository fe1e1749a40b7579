"""Encode texts with a ``tokenizers`` file, running the merges once for each distinct word.

Where a vocabulary drops white space, merges never cross a blank, so a text's ids are the ids of its
blank-separated parts, one after the other.  Parts repeat far more often than texts do; each worker
keeps the ids of the parts it has met in flat numpy arrays and builds a text's ids by gathering.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable
from functools import lru_cache
from itertools import chain

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

#: How a vocabulary of lower-case words cuts its text, and the same for parts of ``PLAIN`` characters in lower case.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
PLAIN = re.compile("[!-~À-ÖØ-öø-ÿ]*")
PLAIN_LINES = re.compile("[!-~À-ÖØ-öø-ÿ\\n]*")
PLAIN_WORD = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\\sa-zß-öø-ÿ0-9]+")


class PartCodes(dict):
    """Part -> running number; parts met for the first time are noted in ``new``."""

    def __init__(self):
        super().__init__()
        self.new: list = []

    def __missing__(self, part) -> int:
        code = self[part] = len(self)
        self.new.append(part)
        return code


def ragged_index(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions ``starts[i] .. starts[i] + lengths[i] - 1`` for each ``i``, concatenated."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


class PartCache:
    """The ids of text parts met so far: up to ``max_parts``; beyond that, the half met most often stays.

    ``encode`` gives the ids of new parts: where each part's ids start in a flat array, how many there are, and that array.
    """

    def __init__(self, encode: Callable[[list], tuple[np.ndarray, np.ndarray, np.ndarray]], max_parts: int):
        self.encode, self.max_parts, self.codes = encode, max_parts, PartCodes()
        self.ids, self.first, self.count, self.met = np.empty(0, np.uint32), *(np.empty(0, np.int64) for _ in range(3))

    def trim(self) -> None:
        """Forget parts if there are too many.  Codes given before no longer hold."""
        if len(self.codes) <= self.max_parts:
            return
        kept = np.sort(np.argsort(-self.met, kind="stable")[:self.max_parts // 2])
        names = list(self.codes)
        self.codes = PartCodes()
        for code, k in enumerate(kept.tolist()):
            self.codes[names[k]] = code
        self.ids = self.ids[ragged_index(self.first[kept], self.count[kept])]
        self.met, self.count = self.met[kept] // 2, self.count[kept]
        self.first = np.cumsum(self.count) - self.count

    def look_up(self, parts: Iterable, n: int) -> np.ndarray:
        """The codes of ``n`` parts, whose ids are then known: see :meth:`gather`."""
        codes = np.fromiter(map(self.codes.__getitem__, parts), np.int64, n)
        if self.codes.new:
            new, self.codes.new = self.codes.new, []
            first, count, ids = self.encode(new)
            self.first, self.count = np.concatenate([self.first, first + len(self.ids)]), np.concatenate([self.count, count])
            self.ids, self.met = np.concatenate([self.ids, ids.astype(np.uint32)]), np.concatenate([self.met, np.zeros(len(new), np.int64)])
        self.met += np.bincount(codes, minlength=len(self.met))
        return codes

    def gather(self, codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The first ``counts`` ids of each part, in a row."""
        return self.ids[ragged_index(self.first[codes], counts)]


class PlainWords:
    """The ids of parts of plain characters, with the vocabulary's merges but without its rules for other text.

    Those rules (normal forms, classes of all letters) take most of an encoder's time, and leave plain text as it is
    but for its case.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = Tokenizer(tokenizer.model)
        self.tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = np.arange(256, dtype="<u2")  # the character that stands for each byte
        for c in range(0xC0, 0x100):
            self.letters[list(chr(c).encode())] = [ord(x) for x in as_bytes.pre_tokenize_str(chr(c))[0][0]]
        vocabulary = tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for t, i in vocabulary.items() if t.endswith("</w>")]] = True

    @staticmethod
    def suits(path: str) -> bool:
        """Whether the file's rules are those that this class knows."""
        with open(path, encoding="utf-8") as f:
            rules = json.load(f)
        normal = [(n["type"], n.get("content")) for n in (rules["normalizer"] or {}).get("normalizers", [])]
        cuts = [(c["type"], c.get("pattern"), c.get("behavior"), c.get("invert")) for c in (rules["pre_tokenizer"] or {}).get("pretokenizers", [])]
        return (normal == [("NFC", None), ("Replace", " "), ("Lowercase", None)] and rules["model"].get("end_of_word_suffix") == "</w>"
                and cuts == [("Split", {"Regex": WORD_PATTERN}, "Removed", True), ("ByteLevel", None, None, None)])

    def encode(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``parts`` in one array, and the number of ids of each part."""
        words = PLAIN_WORD.sub(r"\g<0> ", "\n".join(parts).lower())
        data = np.frombuffer(words.encode(), np.uint8)
        met = np.concatenate([[0], np.cumsum(data == ord(" "))])  # a blank follows each word
        n_words = met[np.concatenate([np.flatnonzero(data == ord("\n")), [len(data)]])]  # up to the end of each part
        lines = self.letters[data].tobytes().decode("utf-16-le").split("\n")
        texts = [" ".join(lines[i:i + 256]) for i in range(0, len(lines), 256)]
        ids = np.concatenate([np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)])
        ends = np.concatenate([[0], np.flatnonzero(self.ends[ids]) + 1])  # where each word's ids end
        return ids, np.diff(ends[np.concatenate([[0], n_words])])


class WordCachedEncoder:
    """Same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, for vocabularies that drop white space.

    Strings of special tokens inside a text count as ordinary text.
    """

    def __init__(self, path: str, max_parts: int = 150_000):
        self.tokenizer = Tokenizer.from_file(path)
        special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.separator, self.separator_id = next(iter(special.items()))
        self.specials = tuple(special)
        self.plain = PlainWords(self.tokenizer) if PlainWords.suits(path) else None
        self.cache = PartCache(self._encode_new, max_parts)

    def _encode_new(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode parts, those of plain characters in the faster way."""
        if self.plain is not None and PLAIN_LINES.fullmatch("\n".join(parts)):
            ids, counts = self.plain.encode(parts)
            return np.cumsum(counts) - counts, counts, ids
        plain = np.array([self.plain is not None and PLAIN.fullmatch(p) is not None for p in parts])
        if not plain.any():
            return self._encode_parts(parts)
        ids, own = self.plain.encode([p for p, is_plain in zip(parts, plain, strict=True) if is_plain])
        starts, counts = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
        starts[plain], counts[plain] = np.cumsum(own) - own, own
        if not plain.all():
            first, counts[~plain], others = self._encode_parts([p for p, is_plain in zip(parts, plain, strict=True) if not is_plain])
            starts[~plain], ids = first + len(ids), np.concatenate([ids, others])
        return starts, counts, ids

    def _encode_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode parts joined by a special token, which costs far less than each alone."""
        self.tokenizer.encode_special_tokens = True
        odd = {i: self.tokenizer.encode(p, add_special_tokens=False).ids for i, p in enumerate(parts) if any(s in p for s in self.specials)}
        self.tokenizer.encode_special_tokens = False
        safe = ["" if i in odd else p for i, p in enumerate(parts)] if odd else parts
        pieces, counts = [], []
        for i in range(0, len(safe), 64):
            ids = np.array(self.tokenizer.encode(self.separator.join(safe[i:i + 64]), add_special_tokens=False).ids, np.uint32)
            cuts = np.flatnonzero(ids == self.separator_id)
            counts.append(np.diff(np.concatenate([[-1], cuts, [len(ids)]])) - 1)
            pieces.append(ids[ids != self.separator_id])
        counts = np.concatenate(counts)
        starts, end = np.cumsum(counts) - counts, int(counts.sum())
        for i, ids in odd.items():
            starts[i], counts[i], end = end, len(ids), end + len(ids)
            pieces.append(np.array(ids, np.uint32))
        return starts, counts, np.concatenate(pieces)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in one array, and the number of ids of each text (null: 0)."""
        self.cache.trim()
        parts = [t.replace("\n", " ").split(" ") if t else [] for t in texts]
        n_parts = np.array([len(own) for own in parts], np.int64)
        codes = self.cache.look_up(chain.from_iterable(parts), int(n_parts.sum()))
        counts = self.cache.count[codes]
        totals = np.concatenate([[0], np.cumsum(counts)])[np.concatenate([[0], np.cumsum(n_parts)])]
        return self.cache.gather(codes, counts), np.diff(totals)


@lru_cache(maxsize=1)
def worker_encoder(path: str) -> WordCachedEncoder:
    """The encoder of this Python worker; later tasks of the worker find the parts it has met."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
    return WordCachedEncoder(path)


def with_end_token(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to each text's ids."""
    return np.insert(ids, np.cumsum(counts), end_id).astype(np.uint32), counts + 1
