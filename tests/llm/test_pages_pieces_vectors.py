import os
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from finlake.llm.embedding_pairs import near_vectors
from finlake.llm.html_text import extract_text, main_text
from finlake.llm.unigram_pieces import MARK, PieceEncoder, UnigramPieces, encode_documents
from tests.llm.rows import ODD_TEXTS, documents

LONG = "This is the first part of an article that is long enough to be told from a menu by its length. "


def test_article_without_what_surrounds_it():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p><p>no";</script></head><body class="nav-open">
      <header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice"><p>{LONG}</p></div>
      <!-- <p>hidden</p> --><article><h1>Title &amp; more</h1><p><b>{LONG}<br>Next&nbsp;line <a href='x>y'>link</a>.<p>Short.
      <div class='ad'>Buy <div>now</div></div><p>Auto&#8230;</p><aside>{LONG}</aside><form><p>Mail</p></form>
      <section id="comments"><article><p>{LONG}</p></article></section></article><footer>&copy; x</footer></body></html>"""
    assert main_text(page) == f"Title & more {LONG}Next line link. Short. Auto…"


def test_pages_without_an_article_element():
    menu = "".join(f'<li><a href="/{k}">Entry number {k}</a></li>' for k in range(5))
    page = f"<body><div><ul>{menu}</ul></div><div><h2>Heading</h2><p>{LONG}</p><p>Short end.</p></div><div>{'Zxq vbn ' * 40}</div></body>"
    assert main_text(page) == f"Heading {LONG}Short end."
    assert [main_text(x) for x in (None, "", "<p>", "plain  text", "<p>a<p>b", "a < b", "<div", "<script>x")] == ["", "", "", "plain text", "a b", "a < b", "<div", ""]


def test_prose_without_stop_words_stays():
    technical = ("Configure cluster nodes before installing packages: set kernel parameters, mount storage volumes, open firewall ports, "
                 "create service accounts. Restart daemons afterwards; verify replication status, disk latency, memory pressure, log rotation.")
    polish = ("Rada miasta przyjęła wczoraj budżet, który przewiduje większe wydatki na szkoły, drogi oraz parki. Mieszkańcy mogą zgłaszać "
              "uwagi przez cały miesiąc, a ostateczna wersja dokumentu zostanie ogłoszona jesienią podczas sesji plenarnej.")
    for text in (technical, polish):
        assert main_text(f"<body><ul><li><a href='/'>Home</a></ul><div><p>{text}</p><p>Short end.</p></div></body>") == f"{text} Short end."


def test_links_inside_an_article_stay():
    menu = "<ul><li><a href='/1'>More of this</a></li></ul>"
    page = f"<article><p>{LONG}</p><p>Source: <a href='/r'>annual report</a></p>{menu}</article>"
    assert main_text(page) == f"{LONG}Source: annual report"


def test_names_of_wrappers_do_not_remove_the_article():
    for page in (f"<div class='content-sidebar-wrap'><article><p>{LONG}</p></article></div>", f"<main class='has-sidebar'><p>{LONG}</p></main>",
                 f"<div class='content-sidebar-wrap'><p>{LONG}</p></div>", f"<div class='sidebar'><main class='menu'><p>{LONG}</p></main></div>",
                 f"<form id='search'><article class='related'><p>{LONG}</p></article></form>"):
        assert main_text(f"<body>{page}<div class='cookie-notice'>{LONG}</div><footer>c</footer></body>") == LONG.strip(), page
    comments = f"<div class='comments'><article>{LONG * 3}</article></div>"
    assert main_text(f"<div><p>The post. {LONG}</p></div>{comments}") == f"The post. {LONG}".strip()


def test_quotes_in_tags_are_read_as_browsers_do():
    assert main_text("<article><p>One <a title='don't'>two</a> three.</p></article>") == "One two three."
    assert main_text('<article><p title="a > b" id = x>One</p><p class="open>Two</p></article>') == "One Two"
    assert main_text("<article><!--><p>One</p><!-- > no --><p>Two</p></article>") == "One Two"


def test_comment_lists_and_share_bars_are_left_out():
    parts = "".join(f"<div class='{name}'><p>{LONG}</p></div>" for name in ("comment-list", "share-buttons", "commentThread", "reader_comments"))
    assert main_text(f"<article><p>Kept.</p>{parts}<div data-id='comments' class='list'>Too.</div></article>") == "Kept. Too."


@pytest.mark.parametrize("bad", ["<a ", "<a x='", "<!", "</script ", "<title></title x", '<p class="', "<b></i>", "&#" + "9" * 5000])
def test_a_long_broken_page_takes_time_in_proportion(bad):
    start = time.process_time()
    assert main_text("<article><p>Start</p>" + bad * (1_000_000 // len(bad))).startswith("Start")
    assert time.process_time() - start < 5  # reading on from each tag would take hours


def test_extraction_keeps_all_pages(spark):
    pages = spark.createDataFrame([(1, "u", None, "old"), (1, "u", f"<p>{LONG}", "old"), (None, None, "", None)], "page_id long, url string, html string, text string")
    assert sorted(r.text for r in extract_text(pages).collect()) == ["", "", LONG.strip()]
    assert extract_text(pages.limit(0)).count() == 0


def best_cut(pieces, word):
    """Score of the best cut, by trying every piece at every place."""
    best = [0.0] + [-1e9] * len(word)
    for i in range(len(word)):
        for j in range(i + 1, len(word) + 1):
            best[j] = max(best[j], best[i] + pieces.get(word[i:j], -1e9))
        if word[i] not in pieces:
            best[i + 1] = max(best[i + 1], best[i] + min(pieces.values()) - 10)
    return best[-1]


def test_cuts_have_the_best_score():
    rng = random.Random(3)
    letters = [MARK, "a", "b", "é", "中"]
    found = {"".join(rng.choices(letters[1:], k=rng.randrange(1, 5))) for _ in range(60)} | {MARK, MARK + "a", MARK + "ab", "a"}
    scores = {p: -rng.random() * 9 for p in sorted(found)}
    model = UnigramPieces(list(scores), list(scores.values()), list(range(256, 256 + len(scores))), list(range(256)))
    for _ in range(300):
        word = MARK + "".join(rng.choices([*letters[1:], "z", "\U0001f600"], k=rng.randrange(9)))
        ids = model.cut([word, MARK])[0]
        total, unknown = 0.0, b""
        for i in [*ids.tolist(), None]:
            if i is not None and i < 256:
                unknown += bytes([i])
                continue
            total += len(unknown.decode()) * model.unknown
            unknown = b""
            total += list(scores.values())[i - 256] if i is not None else 0
        assert total == pytest.approx(best_cut(scores, word))


def test_texts_round_trip(spark):
    model = UnigramPieces.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoder = PieceEncoder(model, max_words=3)
    for _ in range(2):
        assert model.decode(*encoder.encode(ODD_TEXTS)) == [t or "" for t in ODD_TEXTS]
    docs = documents(spark, ODD_TEXTS)
    assert all(r.decoded == (r.text or "") and bool(r.piece_ids) == bool(r.text) for r in encode_documents(docs, model).collect())
    assert encode_documents(docs.limit(0), model).count() == 0


@pytest.mark.parametrize("tile_rows", [30, 4096])
def test_vector_links_match_all_pairs(spark, tile_rows):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(12, 24))
    values = [*(centres[rng.integers(12, size=150)] + rng.normal(size=(150, 24)) * 0.33), *[centres[0]] * 40]
    rows = [(i, [float(x) for x in v], 1) for i, v in enumerate(values)]
    odd = [None, [], [0.0] * 24, [1.0] * 23 + [None], [1.0] * 23 + [float("nan")], [float("inf")] * 24, [1.0] * 5]
    rows += [(1000 + i, v, None) for i, v in enumerate(odd)]
    rows += [(3, rows[3][1], 1), (None, rows[3][1], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, row int").repartition(4)
    found = near_vectors(table, tile_rows=tile_rows).collect()
    good = [(i, np.array(v)) for i, v, _ in rows if v and len(v) == 24 and None not in v and np.isfinite(v).all() and any(v)]
    unit = np.array([v / np.linalg.norm(v) for _, v in good])
    links = unit @ unit.T >= 0.9
    np.fill_diagonal(links, False)
    ids = np.array([i if i is not None else 10**6 for i, _ in good])
    least = ids.copy()
    for _ in range(len(ids)):
        least = np.minimum(least, np.where(links, least, 10**6).min(axis=1))
    expected = [(int(i) if i < 10**6 else None, int(n), int(c)) for i, n, c in zip(ids, links.sum(axis=1), least, strict=True)]
    expected += [(1000 + i, 0, 1000 + i) for i in range(len(odd))]
    assert sorted(((r.vec_id, r.n_links, r.component_id) for r in found), key=str) == sorted(expected, key=str)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)
    assert near_vectors(table.limit(0).withColumn("row", F.lit(1))).count() == 0


def test_vectors_link_within_each_length(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.1]), (3, [0.0, 1.0]), (4, [1.0, 0.0, 0.0]), (5, [3.0, 0.0, 0.0]), (6, [1.0] * 4), (7, [0.0] * 5), (8, [0.0] * 5)]
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found.collect()) == [
        (1, 1, 1), (2, 1, 1), (3, 0, 3), (4, 1, 4), (5, 1, 4), (6, 0, 6), (7, 0, 7), (8, 0, 8)]
