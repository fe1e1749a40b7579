from finlake.sources.directory import index_constituents, ticker_directory

# A made-up constituents page: linked cells, an entity, an unpadded id, an empty cell,
# and a second table that must be ignored.
PAGE = """<html><body><table class="wikitable" id="constituents"><tbody>
<tr><th>Symbol</th><th>Security</th><th>GICS Sector</th><th>GICS Sub-Industry</th>
<th>Headquarters Location</th><th>Date added</th><th>CIK</th><th>Founded</th></tr>
<tr><td><a href="x">AAA</a>
</td><td><a href="/wiki/A">Alpha &amp; Sons</a></td><td>Industrials</td><td>Tools</td>
<td><a href="/wiki/T">Town, Land</a></td><td></td><td>1234</td><td>1923 (1887)</td></tr>
<tr><td>BB.B</td><td>Beta  Corp</td><td>Energy</td><td>Oil &lt;Gas&gt;</td><td>São Paulo</td>
<td>2001-02-03</td><td>0000005678</td><td>1950</td></tr>
</tbody></table>
<table><tr><th>Date</th><th>Added</th></tr><tr><td>2022-01-01</td><td>ZZZ</td></tr></table></body></html>"""


def test_first_table_rows(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, "<html><p>Service unavailable</p></html>"), (3, PAGE)],
                                  "page_id bigint, html string")
    out = index_constituents(pages)
    rows = sorted(out.collect(), key=lambda r: (r.page_id, r.Symbol))
    assert len(rows) == 4
    a = rows[0]
    assert (a.Symbol, a.Security, a.GICS_Sector, a.Headquarters_Location, a.Date_added, a.CIK, a.Founded) == \
        ("AAA", "Alpha & Sons", "Industrials", "Town, Land", None, "0000001234", "1923 (1887)")
    b = rows[1]
    assert (b.Symbol, b.Security, b.GICS_Sub_Industry, b.CIK) == ("BB.B", "Beta  Corp", "Oil <Gas>", "0000005678")


def test_ticker_directory_padding(spark):
    d = spark.createDataFrame([("0", 1234, "AAA", "Alpha"), ("1", 12345678901, "BIG", None), ("2", 1234, "AAA", "Alpha")],
                              "entry_key string, cik_str bigint, ticker string, title string")
    got = {r.entry_key: r.cik10D for r in ticker_directory(d).collect()}
    assert got == {"0": "0000001234", "1": None, "2": "0000001234"}


def parse_first_table(html_text):
    """Reference extraction with the standard-library HTML parser."""
    from html.parser import HTMLParser

    class P(HTMLParser):
        def __init__(self):
            super().__init__(convert_charrefs=False)
            self.depth, self.done, self.rows, self.cell, self.row = 0, False, [], None, None

        def handle_starttag(self, tag, attrs):
            if self.done:
                return
            if tag == "table":
                self.depth += 1
            elif self.depth and tag == "tr":
                self.row = []
            elif self.depth and tag in ("td", "th") and self.row is not None:
                self.cell = [tag, ""]

        def handle_endtag(self, tag):
            if self.done or not self.depth:
                return
            if tag in ("td", "th") and self.cell is not None:
                self.row.append(tuple(self.cell))
                self.cell = None
            elif tag == "tr" and self.row is not None:
                self.rows.append(self.row)
                self.row = None
            elif tag == "table":
                self.done = True

        def handle_data(self, data):
            if self.cell is not None:
                self.cell[1] += data

        def handle_entityref(self, name):
            if self.cell is not None:
                self.cell[1] += f"&{name};"

        def handle_charref(self, name):
            if self.cell is not None:
                self.cell[1] += f"&#{name};"

    p = P()
    p.feed(html_text)
    if not p.depth:
        return []

    def text(v):
        for ent, ch in [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")]:
            v = v.replace(ent, ch)
        v = v.strip()
        return v or None

    header = next(([text(v).replace(" ", "_").replace("-", "_") for _, v in r] for r in p.rows
                   if any(k == "th" for k, _ in r)), [])
    out = []
    for r in p.rows:
        if any(k == "td" for k, _ in r):
            cells = dict(zip(header, [text(v) for _, v in r]))
            cik = cells.get("CIK")
            cells["CIK"] = cik.rjust(10, "0") if cik is not None and len(cik) <= 10 else None
            out.append(cells)
    return out


def test_pages_match_standard_parser(spark):
    import os
    from finlake.sources.tables import read_input
    from tests.conftest import data_root
    cols = ["Symbol", "Security", "GICS_Sector", "GICS_Sub_Industry", "Headquarters_Location", "Date_added", "CIK",
            "Founded"]
    for sf in ("sf0.01", "odd", "sf0.1"):
        pages = read_input(spark, os.path.join(data_root(), sf), "index_pages")
        want = sorted((r.page_id, *[c.get(k) for k in cols]) for r in pages.collect()
                      for c in parse_first_table(r.html))
        got = sorted(tuple(r) for r in index_constituents(pages).collect())
        assert got == want, sf
