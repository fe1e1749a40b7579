"""Jobs without a plain-SQL statement, checked against brute-force Python on built rows."""

import os
import random
from collections import Counter

import pytest

from pyspark.sql import functions as F

from finlake.operators.graphs import company_groups
from finlake.operators.models import approx_distinct_concepts, approx_heavy_tickers
from finlake.operators.facts import sampled_facts
from finlake.operators.prices import approx_price_quantiles
from finlake.operators.companies import directory_constituent_mismatch, filter_ticker_list
from finlake.sources.tables import read_input
from finlake.testing import as_multiset
from tests.conftest import data_root


def union_find_groups(directory, filings):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    links = {}
    for t, link in [(t, ("c", c)) for _, c, t, _ in directory] + [(t, ("a", a)) for a, t in filings]:
        find(t)
        if link in links:
            parent[find(t)] = find(links[link])
        else:
            links[link] = t
    groups = {}
    for t in parent:
        groups.setdefault(find(t), []).append(t)
    return {t: (min(g), len(g)) for g in groups.values() for t in g}


def test_company_groups_match_union_find(spark):
    rng = random.Random(7)
    tickers = [f"T{i:02d}" for i in range(30)] + ["QXT"]
    directory = [(str(i), rng.randint(1, 12), rng.choice(tickers), "x") for i in range(25)]
    filings = [(f"{rng.randint(1, 40):04d}-21-{i}", rng.choice(tickers)) for i in range(30)]
    # A chain, so labels need several rounds to settle, and a hot shared filing.
    filings += [("chain-1", "C1"), ("chain-1", "C2"), ("chain-2", "C2"), ("chain-2", "C3"), ("chain-3", "C3"),
                ("chain-3", "C4")] + [("agent", t) for t in tickers[:5]]
    d = spark.createDataFrame(directory, "entry_key string, cik_str bigint, ticker string, title string")
    f = spark.createDataFrame(filings, "accessionNumber string, ticker string")
    got = {r.ticker: (r.group_id, r.group_size) for r in company_groups(d, f).collect()}
    assert got == union_find_groups(directory, filings)


def test_sketches_within_bounds(spark):
    rf = read_input(spark, os.path.join(data_root(), "sf0.01"), "reported_facts")
    exact = {r.ticker: r.n for r in rf.groupBy("ticker").agg(F.count_distinct("finType").alias("n")).collect()}
    est = {r.ticker: r.n_concepts for r in approx_distinct_concepts(rf).collect()}
    assert est.keys() == exact.keys()
    ok = [abs(est[t] - n) <= (0 if n < 20 else round(0.05 * n)) for t, n in exact.items()]
    assert sum(ok) >= 0.95 * len(ok)

    counts = Counter(r.ticker for r in rf.select("ticker").collect())
    total = sum(counts.values())
    heavy = approx_heavy_tickers(rf, 2).collect()
    kth = sorted(counts.values(), reverse=True)[1]
    assert len(heavy) == 2
    for r in heavy:
        assert abs(r.est_rows - counts[r.ticker]) <= 0.001 * total and counts[r.ticker] >= kth - 0.002 * total
        assert abs(r.share - r.est_rows / total) < 1e-12


def test_price_quantiles_rank_bound(spark):
    rows = [("A", f"2021{m:02d}{d:02d}", float(v)) for m, d, v in
            [(1 + i % 3, 1 + i % 28, (i * 37) % 101) for i in range(300)]]
    rows += [("A", "20210105", float("nan")), ("A", "20210106", None), ("A", "bad", 5.0)]
    p = spark.createDataFrame(rows, "ticker string, yearMonthDay string, adjClose double")
    (r,) = approx_price_quantiles(p).collect()
    vals = sorted(v for _, k, v in rows if v is not None and v == v and k != "bad")
    assert r.quarter == "2021-Q1" and r.n_values == len(vals)
    for q, got in [(0.5, r.p50), (0.9, r.p90)]:
        want_rank = -(-q * len(vals) // 1)
        ranks = [i + 1 for i, v in enumerate(vals) if v == got]
        assert any(abs(k - want_rank) <= -(-0.01 * len(vals) // 1) for k in ranks)


def test_sample_is_seeded_sub_multiset(spark):
    rf = read_input(spark, os.path.join(data_root(), "sf0.01"), "reported_facts")
    a = sampled_facts(rf, 0.05, seed=3)
    b = sampled_facts(rf, 0.05, seed=3)
    ra, rb = Counter(map(tuple, a.collect())), Counter(map(tuple, b.collect()))
    assert ra == rb
    full = Counter(map(tuple, rf.collect()))
    assert not (ra - full)
    n = rf.count()
    assert abs(sum(ra.values()) - 0.05 * n) <= 4 * (n * 0.05 * 0.95) ** 0.5 + 1


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_sector_daily_index_brute_force(spark, sf):
    import datetime as dt
    import math

    from finlake import jobs
    from tests.test_constituents import parse_first_table
    d = os.path.join(data_root(), sf)
    sector = {}
    for r in read_input(spark, d, "index_pages").collect():
        for c in parse_first_table(r.html):
            if c.get("Symbol") is not None and c.get("GICS_Sector") is not None:
                sector[c["Symbol"]] = min(sector.get(c["Symbol"], c["GICS_Sector"]), c["GICS_Sector"])
    per_day = {}
    for r in read_input(spark, d, "daily_prices").collect():
        k = r.yearMonthDay
        try:
            ok = len(k) == 8 and k.isdigit() and dt.datetime.strptime(k, "%Y%m%d")
        except ValueError:
            ok = False
        if ok and r.adjClose is not None and not math.isnan(r.adjClose) and r.ticker in sector:
            per_day.setdefault((r.ticker, k), []).append(r.adjClose)
    by_sector = {}
    for (t, k), v in per_day.items():
        by_sector.setdefault((sector[t], k), []).append(sum(v) / len(v))
    want = as_multiset([(s, k, len(v), sum(v) / len(v)) for (s, k), v in by_sector.items()])
    got = as_multiset(jobs.sector_daily_index(spark, d).collect())
    assert got == want
