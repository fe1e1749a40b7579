"""Small document tables for tests; all texts are made up."""

from __future__ import annotations

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, id string, part int"

ODD_TEXTS = [None, "", " ", "\n", "a", "one two", "  two  blanks ", "tab\there \n new", "trailing \n", " hard blank wide",
             "café ́loose accent", "中文 \U0001f600 mixed", "<|endoftext|> is text <|startoftext|>", "don't we'll I'd",
             "x" * 3000, "word " * 3000, "﷐odd ﷐odd", "100 2000 3.5%", "line one\nline two\n\nline four"]


def documents(spark, texts, **columns):
    """A documents table with columns whose names an operator might use itself."""
    rows = [(i, t, columns.get("lang", [None] * len(texts))[i], "s", len(t or ""), "clash", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3)
