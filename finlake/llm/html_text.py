"""Main text of web pages by two passes over their text blocks.

Markup that never holds an article (menus, footers, forms, scripts, and elements with a class,
id or role that only says advert, sidebar, notice, comments and the like) is left out first, but
not the page's ``<article>`` or ``<main>``, whatever it is named or lies in.  Then:

1. Every block is *good*, *bad* or *short* by its length, its share of stop words and its share
   of link text.  A long block needs no stop words, which technical prose and many languages
   lack, unless it repeats the same few words.  Inside ``<article>`` or ``<main>`` only blocks
   that are nearly all links are bad.
2. A short block takes the label of the nearest decided block before or after it; good wins a
   tie, and a page without decided blocks keeps its short ones.

If a page has an ``<article>`` or ``<main>``, only blocks in there count.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Comments, elements whose content is no text, tags, and declarations.  A quote in a tag opens a value only after ``=``, and
#: one that never closes is a plain character.  Whatever is still open at the end of the page ends there (a tag is text
#: then), so that no part of a page is read again and again.
MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(script|style|noscript|template|svg|textarea|title)(?=[\s/>]).*?(?:(?=</\1[\s/>])|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))*+)(>|\Z)
    | <[!?][^>]*+(?:>|\Z)""", re.S | re.I | re.X)
NAMED = re.compile(r"""(?<![^\s"'/])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
LONG_NUMBER = re.compile(r"&#([0-9]{8,}+)")
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
WORD = re.compile(r"[^\W\d_]+")

#: Elements that are no part of an article.
LEFT_OUT = frozenset("nav footer aside form button select iframe object head menu dialog".split())
#: Words that mark such a part, if a class, id or role has no others than these and ``PART_WORDS``.
LEFT_OUT_NAMES = frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie
    cookies consent notice alert popup modal overlay menu nav navbar navigation breadcrumb breadcrumbs sidebar aside
    complementary footer contentinfo masthead toolbar search login signup subscribe newsletter share sharing social related
    recommended comment comments replies disqus widget pagination pager""".split())
#: Words that only say what shape such a part has, or whose it is.
PART_WORDS = frozenset("""area bar block body box button buttons container count form group icons inner item items left link links
    list panel right section slot text thread top bottom title unit wrap wrapper reader readers user users site page""".split())
#: Elements that start and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that end where the next of their kind starts.
UNCLOSED = frozenset("p li dd dt td th tr option".split())
STOP_WORDS = frozenset("""a an and are as at be by for from has he in is it its of on or that the this to was were which with you
    aber als auf aus bei das dem den der des die ein eine einer es für im ist mit nicht sich sie sind und von zu
    au aux avec ce dans de des du elle en est et il la le les mais ou par pas pour que qui se sur un une
    al como con del el ella en es esta la las lo los más no o para por que se su un una y""".split())

SHORT, LONG = 70, 200
LINK_SHARE, STOP_SHARE = 0.2, 0.3
#: Share of link text that makes a block of an article a mere list of links.
ALL_LINKS = 0.8
#: Distinct words a word, below which a block only repeats itself.
VARIETY = 0.1


def _says_left_out(attributes: str) -> bool:
    """Whether a class, id or role names nothing but a part in ``LEFT_OUT_NAMES``."""
    names = ({w.lower() for w in NAME_WORD.findall(name)} for found in NAMED.findall(attributes) for name in "".join(found).split())
    return any(words & LEFT_OUT_NAMES and words <= LEFT_OUT_NAMES | PART_WORDS for words in names)


def decoded(text: str) -> str:
    """``text`` with its character references resolved, numbers of any length included."""
    return html.unescape(LONG_NUMBER.sub(lambda m: f"&#{m[1].lstrip('0')[:8] or '0'}", text))


def blocks(page: str, every_article: bool = False) -> list[tuple[str, int, bool]]:
    """Text blocks of a page in order: ``(text, characters in links, inside an article)``.

    ``<main>`` counts inside elements that are left out too; ``every_article``: so do ``<article>``
    and what is hidden.
    """
    out: list[tuple[str, int, bool]] = []
    pieces: list[str] = []
    open_tags: list[tuple[str, bool, bool]] = []  # (tag, left out, inside an article)
    n_open: Counter[str] = Counter()
    links = in_link = at = 0

    def close() -> None:
        nonlocal pieces, links
        text = " ".join(decoded("".join(pieces)).split())
        if text:
            out.append((text, links, bool(open_tags) and open_tags[-1][2]))
        pieces, links = [], 0

    for m in MARKUP.finditer(page):
        if m[3] and not m[5]:
            break
        left_out = bool(open_tags) and open_tags[-1][1]
        if m.start() > at and not left_out:
            pieces.append(page[at:m.start()])
            links += in_link * len(pieces[-1])
        at = m.end()
        tag = (m[3] or "").lower()
        if tag == "br":
            pieces.append(" ")
        elif tag == "a":
            in_link = int(not m[2])
        if tag not in BLOCKS and tag not in LEFT_OUT and not (tag and NAMED.search(m[4])) and not (m[2] and n_open[tag]):
            continue
        if tag in BLOCKS:
            close()
        if m[2]:
            while n_open[tag]:
                ended = open_tags.pop()[0]
                n_open[ended] -= 1
                if ended == tag:
                    break
        elif tag not in VOID:
            if tag in UNCLOSED and open_tags and open_tags[-1][0] == tag:
                open_tags.pop()
                n_open[tag] -= 1
            above = open_tags[-1] if open_tags else ("", False, False)
            article = above[2] or tag in ("article", "main")
            hidden = bool(HIDDEN.search(m[4]))
            if article and not above[2]:
                drop = not every_article and (hidden or above[1] and tag != "main")
            else:
                drop = above[1] or hidden or tag in LEFT_OUT or tag == "header" and not article or tag not in ("html", "body") and _says_left_out(m[4])
            open_tags.append((tag, drop, article))
            n_open[tag] += 1
    if not (open_tags and open_tags[-1][1]):
        pieces.append(page[at:])
    close()
    return out


def label(text: str, links: int, article: bool) -> bool | None:
    """Whether a block is main text; null if it is too short to tell."""
    if article:
        return links <= ALL_LINKS * len(text)
    if links > LINK_SHARE * len(text):
        return False
    if len(text) < SHORT:
        return None
    words = WORD.findall(text.lower())
    if sum(w in STOP_WORDS for w in words) >= STOP_SHARE * len(words):
        return True
    return len(set(words)) >= VARIETY * len(words) if len(text) >= LONG else None


def main_text(page: str | None) -> str:
    """The main text of a page, blocks joined by blanks."""
    found = blocks(page or "")
    if all(len(b[0]) < SHORT for b in found):  # the article may lie in what was left out
        every = blocks(page or "", every_article=True)
        found = every if any(b[2] for b in every) else found
    if any(b[2] for b in found):
        found = [b for b in found if b[2]]
    labels = [label(*b) for b in found]
    near: list[tuple[float, bool]] = []
    last = (float("-inf"), True)
    for i, own in enumerate(labels):
        last = (i, own) if own is not None else last
        near.append(last)
    last, kept = (float("inf"), True), []
    for i in range(len(found) - 1, -1, -1):
        last = (i, labels[i]) if labels[i] is not None else last
        before, after = i - near[i][0], last[0] - i
        if near[i][1] if before < after else last[1] if after < before else near[i][1] or last[1]:
            kept.append(found[i][0])
    return " ".join(reversed(kept))


def extract_text(pages: DataFrame, *, html_col: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of each page (a column of that name is replaced).

    A null or empty page, or one without main text, has an empty text.
    """
    columns = [c for c in pages.columns if c != "text"]
    kept = pages.select(*[F.col(f"`{c}`") for c in columns])
    at = columns.index(html_col)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(p) for p in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "text"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema), "text string"])
    return kept.mapInArrow(task, schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every stored page."""
    found = extract_text(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
