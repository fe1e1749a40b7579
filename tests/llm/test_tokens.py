import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from finlake.llm.byte_pairs import BytePairs
from finlake.llm.packing import pack_documents, pack_lengths, step_groups
from finlake.llm.token_files import pack_ids, read_token_files, unpack_ids, write_token_files
from finlake.llm.word_cache import WordCachedEncoder
from tests.llm.rows import ODD_TEXTS, documents


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def plain_ids(name, texts):
    plain = Tokenizer.from_file(tokenizer_file(name))
    plain.encode_special_tokens = True
    return [plain.encode(t or "", add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_remembered_parts_give_the_ids_of_whole_texts(name):
    path = tokenizer_file(name)
    encoder = BytePairs.from_tokenizer(path, max_slices=30) if name.startswith("byte") else WordCachedEncoder(path, max_parts=30)
    chars = random.Random(5)
    texts = ODD_TEXTS + ["".join(chars.choices("ab \n\t.,'1é  ́\x1c", k=40)) for _ in range(300)]
    for _ in range(2):  # the second pass reads remembered parts
        ids, counts = encoder.encode(texts)
        assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == plain_ids(name, texts)


def test_plain_words_skip_the_rules_for_other_text():
    """Made-up strings of plain characters, contractions and look-alikes of special tokens."""
    encoder, chars = WordCachedEncoder(tokenizer_file("word_bpe_49k.json")), random.Random(8)
    letters = [*map(chr, [*range(0x21, 0x7F), *range(0xC0, 0x100)]), "'s", "'LL", "<|endoftext|>", "</w>"]
    parts = ["", *("".join(chars.choices(letters, k=chars.randrange(9))) for _ in range(3000))]
    expected = plain_ids("word_bpe_49k.json", parts)
    encoder.tokenizer = None  # only the faster way is left
    plain = [i for i, p in enumerate(parts) if "×" not in p and "÷" not in p]
    starts, counts, ids = encoder._encode_new([parts[i] for i in plain])
    assert [ids[s:s + n].tolist() for s, n in zip(starts, counts, strict=True)] == [expected[i] for i in plain]


def test_packed_ids_round_trip_over_all_byte_lengths():
    ids = np.concatenate([np.arange(70_000), np.full(9, 3_000_000_000), [5]]).astype(np.uint32)
    for some in (ids, ids[:1], ids[:0], ids[-3:]):
        assert unpack_ids(*pack_ids(some), len(some)).tolist() == some.tolist()


def test_token_files_hold_all_documents_in_order(spark, tmp_root):
    docs = documents(spark, ODD_TEXTS)
    docs = docs.unionByName(docs.where("doc_id = 5"))  # a row that repeats
    write_token_files(docs, f"{tmp_root}/t", BytePairs.from_tokenizer(tokenizer_file("byte_bpe_50k.json")), block_ids=500)
    found = sorted((r.start, r.doc_id, r.n_tokens, bytes(r.ids)) for r in read_token_files(spark, f"{tmp_root}/t").collect())
    expected, at = [], 0
    for i, ids in sorted([*enumerate(plain_ids("byte_bpe_50k.json", ODD_TEXTS)), (5, plain_ids("byte_bpe_50k.json", ["one two"])[0])]):
        expected.append((at, i, len(ids) + 1, np.array([*ids, 2], "<u4").tobytes()))
        at += len(ids) + 1
    assert found == expected


def test_no_documents_give_no_tokens(spark, tmp_root):
    docs = documents(spark, ODD_TEXTS).limit(0)
    write_token_files(docs, f"{tmp_root}/t", BytePairs.from_tokenizer(tokenizer_file("byte_bpe_50k.json")))
    assert read_token_files(spark, f"{tmp_root}/t").count() == 0
    assert pack_documents(docs, tokenizer_file("word_bpe_49k.json")).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_windows_are_full_but_for_one(seed):
    rng = random.Random(seed)
    lengths = [rng.choice([1, 1, 3, 40, 511, 512, 513, 3000, 4096, 9000]) for _ in range(rng.choice([1, 20, 400]))]
    windows = pack_lengths(lengths)
    held = sorted(p for _, pieces in windows for p in pieces)
    for doc, n in enumerate(lengths):
        own = [p for p in held if p[0] == doc]
        assert [s for _, s, _ in own] == np.cumsum([0, *(k for _, _, k in own)])[:-1].tolist()
        assert sum(k for _, _, k in own) == n
    assert sum(sum(p[2] for p in pieces) < size for size, pieces in windows) <= 1
    groups = step_groups(windows, 8)
    assert sorted(set(groups)) == list(range(max(groups) + 1))


def test_packed_documents_keep_every_id(spark):
    rows = pack_documents(documents(spark, ODD_TEXTS), tokenizer_file("word_bpe_49k.json"), pool_ids=700).collect()
    for i, ids in enumerate(plain_ids("word_bpe_49k.json", ODD_TEXTS)):
        own = sorted((r.start, bytes(r.ids)) for r in rows if r.doc_id == i)
        assert zlib.crc32(b"".join(x for _, x in own)) == zlib.crc32(np.array([*ids, 2], "<u4").tobytes())
        assert {r.doc_tokens for r in rows if r.doc_id == i} == {len(ids) + 1}
    for sequence in {r.sequence_id for r in rows}:
        own = sorted((r.offset, r.length) for r in rows if r.sequence_id == sequence)
        assert [o for o, _ in own] == np.cumsum([0, *(n for _, n in own)])[:-1].tolist()
        assert sum(n for _, n in own) <= 4096
