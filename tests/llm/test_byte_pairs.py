import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from finlake.llm import byte_pairs
from finlake.llm.byte_pairs import BytePairs, document_token_digests, encode_documents
from tests.llm.rows import ODD_TEXTS, documents

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def pairs():
    return BytePairs.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), max_slices=300)


@pytest.fixture(scope="module")
def plain(pairs):
    return tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=pairs.ranks, special_tokens={}).encode_ordinary


@pytest.mark.parametrize("long_slice", [3, 100])
def test_ids_are_those_of_the_tokenizer_library(pairs, plain, monkeypatch, long_slice):
    monkeypatch.setattr(byte_pairs, "LONG_SLICE", long_slice)
    rng = random.Random(4)
    parts = ["a", "b", "s", "t", "re", "ve", "ll", "'", "'", " ", " ", "\n", "\t", "1", "é", "!", "中", "\x1c", "\xa0", "\U0001f600", "ǅ", "²", "Ᲊ"]
    for size in (0, 3, 40, 3000):
        texts = ODD_TEXTS + ["".join(rng.choices(parts, k=size)) for _ in range(40)]
        ids, counts = pairs.encode(texts)
        own = np.split(ids, np.cumsum(counts)[:-1])
        assert [x.tolist() for x in own] == [plain(t or "") for t in texts]
        assert [x.decode() for x in pairs.decode(ids, counts)] == [t or "" for t in texts]
        for text, x, offsets in zip(texts, own, np.split(pairs.offsets(ids, counts), np.cumsum(counts)[:-1]), strict=True):
            for i in range(0, len(x), 50):  # any id can be placed without those before it
                token = pairs.decode(x[i:i + 1], np.array([1]))[0]
                assert text.encode()[offsets[i]:offsets[i] + len(token)] == token


def test_scan_gives_the_states_of_a_plain_walk():
    functions = np.random.default_rng(2).integers(0, 9, 300_000).astype(np.uint8)
    found, state = byte_pairs.states_before(functions), byte_pairs.FRESH
    for f, s in zip(functions.tolist(), found.tolist(), strict=True):
        assert s == state
        state = byte_pairs.FUNCTIONS[f, state]


def test_encoded_documents_keep_other_columns(spark, pairs):
    docs = documents(spark, ODD_TEXTS)
    docs = docs.unionByName(docs.where("doc_id = 5")).withColumnRenamed("part", "token_ids")
    found = encode_documents(docs, pairs, batch_chars=10).collect()
    assert sorted((r.doc_id, r.id, bytes(r.decoded).decode()) for r in found) == sorted([(i, "clash", t or "") for i, t in enumerate(ODD_TEXTS)] + [(5, "clash", "one two")])
    assert all(len(r.token_offsets) == 2 * len(r.token_ids) for r in found)
    assert encode_documents(docs.limit(0), pairs).count() == 0


def test_document_digests(spark, tmp_root, plain):
    documents(spark, ODD_TEXTS).write.parquet(f"{tmp_root}/documents.parquet")
    found = document_token_digests(spark, tmp_root).collect()
    expected = []
    for i, text in enumerate(ODD_TEXTS):
        ids = np.array(plain(text or ""), "<u4")
        expected.append((i, len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()))
    assert sorted(map(tuple, found)) == expected
