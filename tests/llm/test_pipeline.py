import random

import pytest



def test_pipeline_keeps_clean_documents_once(spark, tmp_root):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    rng = random.Random(1)
    # Made-up prose; the credential is made up too.
    vocabulary = ["".join(rng.choices(["th", "er", "on", "ing", "a"], k=3)) for _ in range(300)]
    texts = [" ".join(rng.choices(vocabulary, k=120)) for _ in range(30)]
    texts += [texts[0], texts[1] + " again", "12345 678", None, "too short", " ".join(texts[3].split()[:60]) + " token = 'abcdef0123456789abcd'"]
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_root}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(25)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_root}/labels.parquet")
    packed = corpus_pipeline.run(spark, tmp_root).collect()
    assert {r.doc_id for r in packed} == {*range(30), 35}
    assert sum(r.length for r in packed) == sum({r.doc_id: r.doc_tokens for r in packed}.values())
    docs = spark.read.parquet(f"{tmp_root}/documents.parquet")
    masked = corpus_pipeline.mask_secrets(spark, docs, tmp_root).where("doc_id = 35").first()
    assert masked.text.endswith(" [secret]'") and masked.n_chars == len(masked.text)


def test_one_row_stays_of_equal_ones_whatever_their_ids(spark):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    text = "one made up text that is stored again and again"
    rows = [(7, text), (7, text), (None, text), (9, text), (8, "another text of its own entirely"), (None, None), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "").collect()
    assert sorted(((r.doc_id, r.text) for r in kept), key=str) == sorted([(7, text), *rows[4:]], key=str)


def test_copies_are_left_out_without_moving_texts(spark):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    docs = spark.createDataFrame([(i, f"a made up text of {i // 2} words") for i in range(20)], "doc_id long, text string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables of any size
    try:
        kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
        assert sorted(r.doc_id for r in kept.collect()) == list(range(0, 20, 2))
        plan = kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_slices_hold_all_rows_and_little_text():
    pa = pytest.importorskip("pyarrow")
    from finlake.llm.batches import TEXT_BYTES, slices

    texts = ["x" * TEXT_BYTES * 2, None, "", "é" * (TEXT_BYTES // 4), "y" * (TEXT_BYTES // 2), "z", None, "x" * TEXT_BYTES * 3]
    found = [s.column(0).to_pylist() for s in slices(pa.record_batch([pa.array(texts, pa.string())], names=["text"]), 0)]
    assert [t for own in found for t in own] == texts
    assert all(len(own) == 1 or sum(len((t or "").encode()) for t in own) <= TEXT_BYTES for own in found)
    assert len(found) == 4
