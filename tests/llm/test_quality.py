import random
import re
from collections import Counter

from pyspark.sql import functions as F

from finlake.llm.quality import assess, document_quality, likelihood_ratios
from tests.llm.rows import ODD_TEXTS, documents


def plain_statistics(text):
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed, by the definitions."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside), failed


def test_statistics_match_their_definitions(spark):
    rng = random.Random(3)
    texts = ODD_TEXTS + ["".join(rng.choices(["a ", "b ", "é\n", "c# ", "<d>\t", "\x0b", "\n", "\U0001f600 "], k=rng.randrange(200))) for _ in range(80)]
    found = assess(documents(spark, texts), [0.0] * 16)
    assert [c for c in found.columns if c in ("id", "part", "source")] == ["source", "id", "part"]
    rows = {r.doc_id: r for r in found.collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain_statistics(text), text
        assert r.kept == (not r.base_failed)


def test_texts_unlike_trusted_ones_are_dropped(spark):
    rng = random.Random(4)  # made-up words: the good ones and the junk ones never meet
    good = [" ".join(f"good{rng.randrange(10)}" for _ in range(80)) for _ in range(40)]
    junk = [" ".join(f"junk{rng.randrange(10)}" for _ in range(80)) for _ in range(20)]
    docs = documents(spark, good + junk)
    ratios = likelihood_ratios(docs, docs.where("doc_id < 20").select("doc_id"), n_buckets=1024)
    kept = {r.doc_id for r in assess(docs, ratios).where("kept").collect()}
    assert kept == set(range(40))


def test_clean_documents_that_nobody_rated_stay(spark):
    rng = random.Random(5)  # made-up words, most of them rare, so that each text has some of its own
    clean = [" ".join(f"w{int(rng.paretovariate(0.6))}" for _ in range(120)) for _ in range(120)]
    junk = [" ".join(f"junk{rng.randrange(10)}" for _ in range(80)) for _ in range(10)]
    docs = documents(spark, clean + junk)
    ratios = likelihood_ratios(docs, docs.where("doc_id < 40").select("doc_id"))
    found = assess(docs, ratios).where("not base_failed")
    assert {r.doc_id for r in found.where("kept").collect()} == {r.doc_id for r in found.where("doc_id < 120").collect()}


def test_a_few_toxic_words_in_ordinary_prose_are_enough(spark, tmp_root):
    rng = random.Random(6)  # made-up words; "slur0" to "slur3" stand for insults
    prose = [[f"w{int(rng.paretovariate(0.6))}" for _ in range(150)] for _ in range(160)]
    for k in range(40):
        for place, form in zip(rng.sample(range(150), 3), ("slur{}", "Slur{},", "slur{}!"), strict=True):
            prose[k][place] = form.format(rng.randrange(4))
    prose[159][7] = "slur1"  # one such word may be a quotation
    documents(spark, [" ".join(x) for x in prose]).write.parquet(f"{tmp_root}/documents.parquet")
    rated = [(i, 1, int(i < 40)) for i in range(159) if i % 2]
    spark.createDataFrame(rated, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_root}/labels.parquet")
    found = document_quality(spark, tmp_root).where("not base_failed")
    assert {r.doc_id for r in found.where("kept").collect()} == {r.doc_id for r in found.where("doc_id >= 40").collect()}


def test_no_documents_and_no_trusted_ones(spark):
    docs = documents(spark, ODD_TEXTS)
    ratios = likelihood_ratios(docs.limit(0), docs.limit(0).select("doc_id"), n_buckets=8)
    assert ratios == [0.0] * 8
    assert assess(docs.limit(0), ratios).count() == 0
    assert assess(docs.withColumn("doc_id", F.lit(None).cast("long")), ratios).count() == len(ODD_TEXTS)


def test_filters_are_not_pushed_into_the_statistics(spark):
    found = assess(documents(spark, ["a b c"]), [0.0] * 16).where("kept")
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Filter ") == 1 and plan.index("Filter ") < plan.index("Generate explode")
