import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from finlake.llm.language_id import ContextTrees, byte_strings, identify, train
from finlake.llm.sharding import shard_documents
from tests.llm.rows import ODD_TEXTS, documents


def plain_bits(learned: bytes, context: bytes, byte: int, order: int) -> float:
    """Code length of a byte, walking from the longest context to the shortest."""
    ends = range(order, len(learned))
    after = Counter(learned[i] for i in ends if learned[i - len(context):i] == context)
    total, kinds = after.total(), len(after)
    if after[byte]:
        return np.log2((total + kinds) / after[byte])
    paid = np.log2((total + kinds) / kinds) if total else 0
    return paid + (plain_bits(learned, context[1:], byte, order) if context else 8)


def test_code_lengths_follow_escapes_to_shorter_contexts():
    rng, order = random.Random(1), 2
    learned = [bytes(rng.choices(letters, k=150)) for letters in (b"abc\xc3", b"bcd ", b"z")]
    found = [Counter(byte_strings(np.frombuffer(x, np.uint8), order + 1)[order:].tolist()) for x in learned]
    strings = np.array(sorted(set().union(*found)))
    trees = ContextTrees(["x", "y", "z"], order, strings, np.array([[c[s] for c in found] for s in strings.tolist()]))
    texts = ["".join(rng.choices("abcdz \xe9\u4e2d", k=30)) for _ in range(20)]
    bits, sizes = trees.code_lengths(texts)
    for text, own, size in zip(texts, bits, sizes, strict=True):
        raw = b" " * order + text.encode()
        assert size == len(raw) - order
        want = [sum(plain_bits(x, raw[i - order:i], raw[i], order) for i in range(order, len(raw))) for x in learned]
        assert own == pytest.approx(want, rel=1e-5)


def made_up_language(rng, syllables, n):
    return " ".join("".join(rng.choices(syllables, k=rng.randrange(1, 4))) for _ in range(n)).capitalize()


def test_languages_of_texts_never_seen(spark):
    rng = random.Random(2)
    kinds = {"aa": ["the", "ing", "on"], "bb": ["lich", "ung", "ö"], "cc": ["eau", "é", "on"]}
    texts, langs = [], []
    for k in range(240):
        lang = list(kinds)[k % 3]
        texts.append(made_up_language(rng, kinds[lang], 40))
        langs.append(lang)
    docs = documents(spark, texts + ODD_TEXTS, lang=langs + [None] * len(ODD_TEXTS))
    model = train(docs.where("doc_id < 120"), per_language=30)
    rows = {r.doc_id: r for r in identify(docs, model).collect()}
    assert len(rows) == len(texts) + len(ODD_TEXTS)
    assert all(rows[i].lang_pred == langs[i] for i in range(120, 240))
    assert all(rows[i].bits_per_byte < 4 for i in range(120, 240))  # a byte of 40 kinds takes 5.3 bits without a model
    for i, text in enumerate(ODD_TEXTS, len(texts)):
        assert (rows[i].lang_pred == "und") == (not any(c.isalpha() for c in text or ""))
        assert 0 <= rows[i].score <= 1
    assert identify(docs.limit(0), model).count() == 0
    untaught = identify(docs, train(docs.limit(0)))  # nothing to learn from: no language is known
    assert {(r.lang_pred, r.score) for r in untaught.collect()} == {("und", 0.0)}


def test_other_scripts_are_dear_in_every_language(spark):
    rng = random.Random(3)
    docs = documents(spark, [made_up_language(rng, ["the", "ing", "é", "ö"], 40) for _ in range(40)], lang=["aa"] * 40)
    bits, sizes = train(docs).code_lengths(["Городской совет вчера принял бюджет на школы и дороги.", "市议会昨天通过了预算，计划增加对学校的支出。"])
    assert (bits[:, 0] / sizes > 8).all()  # more than bytes that nothing is known of


@pytest.mark.parametrize("limit", [60, 500, 10**9])
def test_shards_fit_and_only_large_buckets_split(spark, limit):
    docs = documents(spark, ODD_TEXTS + ["same text"] * 150 + ["é" * 20] * 40).withColumn("shard", F.lit("clash"))
    docs = docs.withColumn("doc_id", F.when(F.col("doc_id") < 80, F.col("doc_id")))  # many rows share the null id
    rows = shard_documents(docs, max_bytes=limit).collect()
    assert len(rows) == len(ODD_TEXTS) + 190
    shards = {}
    for r in rows:
        assert r.n_bytes == len((r.text or "").encode())
        shards.setdefault(r.shard, []).append(r.n_bytes)
        assert r.shard_bytes >= r.n_bytes
    for bits, sizes in shards.items():
        assert sum(sizes) <= limit or len(sizes) == 1
        assert not any(other != bits and other.startswith(bits) for other in shards)
        if bits:  # its parent was too large
            assert sum(sum(s) for other, s in shards.items() if other.startswith(bits[:-1])) > limit


def test_no_documents_give_no_shards(spark):
    assert shard_documents(documents(spark, ODD_TEXTS).limit(0)).count() == 0
