import random
import re

import pytest
from pyspark.sql import functions as F

from finlake.llm.components import components
from finlake.llm.near_duplicates import bands, near_duplicates, parities, shingle_sets
from tests.llm.rows import ODD_TEXTS, documents


def plain_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def plain_components(texts):
    sets, root = [plain_set(t) for t in texts], list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return [(len(s), find(i)) for i, s in enumerate(sets)]


def edited(rng, words, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return words


def collection(seed):
    """Made-up texts: chains of edits, groups around a passage that many share, copies, odd texts."""
    rng = random.Random(seed)
    texts = list(ODD_TEXTS)
    passage = [f"p{k}" for k in range(50)]
    for size in (6, 20, 33, 45, 90, 130, 300, 520):
        words = [f"w{rng.random()}" for _ in range(size)]
        for _ in range(9):
            texts.append(" ".join(words))
            texts.append(" ".join(edited(rng, words, max(1, size // rng.choice([15, 25, 40])))).upper())
            words = edited(rng, words, max(1, size // 60)) + [f"t{rng.random()}"] * (size // 50)
    for _ in range(60):
        texts.append(" ".join(passage + [f"o{rng.random()}" for _ in range(rng.randrange(25))]))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_match_all_pairs(spark, seed):
    texts = collection(seed)
    rows = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(documents(spark, texts)).collect()}
    expected = plain_components(texts)
    assert [rows[i] for i in range(len(texts))] == expected
    assert len({c for _, c in expected}) < len(texts) - 50


def test_linked_sets_have_equal_parts():
    rng = random.Random(7)
    for size in (5, 30, 36, 100, 127, 140, 600, 2100):
        words = [f"w{rng.random()}" for _ in range(size + 4)]
        for cut in (0, size // 8, size // 4):
            a, b = shingle_sets([" ".join(words), " ".join(words[cut:])])
            assert 100 * len(b) >= 75 * len(a)
            assert any(set(parities(a, k)) & set(parities(b, k)) for k in set(bands(len(a))) & set(bands(len(b))))


def test_odd_rows_and_no_rows(spark):
    docs = documents(spark, ["a b c d e f", "A B  C d\te f", None, "other"])
    docs = docs.unionByName(docs.withColumn("doc_id", F.lit(None).cast("long"))).unionByName(docs.where("doc_id = 3"))
    rows = sorted(((r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()), key=str)
    assert rows == sorted([(0, 2, 0), (1, 2, 0), (2, 0, 2), (3, 1, 3), (3, 1, 3), (None, 2, 0), (None, 2, 0), (None, 0, None), (None, 1, 3)], key=str)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(5, k) for k in range(20, 60)] + [(7, 7), (3, 59)]
    found = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(100, 141), 100), **dict.fromkeys([3, 5, *range(20, 60)], 3)}
