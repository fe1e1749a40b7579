"""Spark decoders against plain-Python decoders (stdlib json) on the dirty payload tables."""

import datetime as dt
import json
import os
import re

import pytest

from finlake import jobs
from finlake.sources.tables import read_input
from finlake.testing import as_multiset
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd"]
FILING_KEYS = ["accessionNumber", "filingDate", "reportDate", "acceptanceDateTime", "act", "form", "fileNumber",
               "filmNumber", "items", "size", "isXBRL", "isInlineXBRL", "primaryDocument", "primaryDocDescription"]


def iso(v):
    if not isinstance(v, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        return None
    try:
        return dt.date.fromisoformat(v)
    except ValueError:
        return None


def load(status, body):
    if status != 200:
        return "http_status", None
    try:
        return None, json.loads(body)
    except (ValueError, TypeError):
        return "malformed_json", None


def facts_doc(status, body):
    reason, doc = load(status, body)
    if reason:
        return reason, None
    f = doc.get("facts") if isinstance(doc, dict) else None
    ug = f.get("us-gaap") if isinstance(f, dict) else None
    return (None, ug) if isinstance(ug, dict) else ("missing_data", None)


def filings_doc(status, body):
    reason, doc = load(status, body)
    if reason:
        return reason, None
    f = doc.get("filings") if isinstance(doc, dict) else None
    rec = f.get("recent") if isinstance(f, dict) else None
    if not isinstance(rec, dict) or any(not isinstance(rec.get(k), list) for k in FILING_KEYS):
        return "missing_data", None
    if len({len(rec[k]) for k in FILING_KEYS}) > 1:
        return "unequal_arrays", None
    return None, rec


def chart_doc(status, body):
    reason, doc = load(status, body)
    if reason:
        return reason, None
    c = doc.get("chart") if isinstance(doc, dict) else None
    res = c.get("result") if isinstance(c, dict) else None
    if not isinstance(res, list) or not res or not isinstance(res[0], dict):
        return "missing_data", None
    ts = res[0].get("timestamp")
    ind = res[0].get("indicators")
    adj = ind.get("adjclose") if isinstance(ind, dict) else None
    adj = adj[0].get("adjclose") if isinstance(adj, list) and adj and isinstance(adj[0], dict) else None
    if not isinstance(ts, list) or not isinstance(adj, list):
        return "missing_data", None
    if len(ts) != len(adj):
        return "unequal_arrays", None
    return None, (ts, adj)


def fnum(v):
    return None if v is None else float(v)


@pytest.mark.parametrize("sf", FOLDERS)
def test_company_facts(spark, sf):
    d = os.path.join(data_root(), sf)
    want = []
    for p in read_input(spark, d, "fact_payloads").collect():
        _, ug = facts_doc(p.status, p.body)
        for concept, c in (ug or {}).items():
            units = c.get("units") if isinstance(c, dict) else None
            if not isinstance(units, dict) or not units:
                continue
            obs = next(iter(units.values())) or []
            has_start = any(o.get("start") is not None for o in obs)
            for o in obs:
                s, e = iso(o.get("start")), iso(o.get("end"))
                mw = None if not has_start else (max((e - s).days, 0) // 30 if s and e else 0)
                key = (e or s).strftime("%Y%m%d") if (e or s) else None
                want.append((p.fetch_id, p.ticker, concept, c.get("label"), c.get("description"), o.get("start"),
                             o.get("end"), fnum(o.get("val")), o.get("accn"), o.get("fp"), o.get("form"),
                             o.get("filed"), mw, key))
    assert as_multiset(jobs.company_facts(spark, d).collect()) == as_multiset(want)


@pytest.mark.parametrize("sf", FOLDERS)
def test_filings(spark, sf):
    d = os.path.join(data_root(), sf)
    want = []
    for p in read_input(spark, d, "submission_payloads").collect():
        _, rec = filings_doc(p.status, p.body)
        if rec is None:
            continue
        cik = re.sub(r"^CIK", "", p.cik)
        cik10 = cik.rjust(10, "0") if len(cik) <= 10 else None
        for i in range(len(rec["accessionNumber"])):
            v = {k: rec[k][i] for k in FILING_KEYS}
            parts = [cik10, v["accessionNumber"], v["primaryDocument"]]
            url = None if any(x is None for x in parts) else \
                f"https://www.sec.gov/Archives/edgar/data/{cik10}/{v['accessionNumber'].replace('-', '')}/" \
                f"{v['primaryDocument']}"
            day = iso(v["reportDate"]) or iso(v["filingDate"])
            want.append((p.fetch_id, *[v[k] for k in FILING_KEYS], url, day.strftime("%Y%m%d") if day else None,
                         p.ticker))
    assert as_multiset(jobs.decoded_filings(spark, d).collect()) == as_multiset(want)


@pytest.mark.parametrize("sf", FOLDERS)
def test_stock_prices(spark, sf):
    d = os.path.join(data_root(), sf)
    want = []
    for p in read_input(spark, d, "chart_payloads").collect():
        _, arrays = chart_doc(p.status, p.body)
        if arrays is None:
            continue
        bars = [(dt.datetime.fromtimestamp(t, dt.timezone.utc).date(), fnum(a)) for t, a in zip(*arrays)]
        q, m = {}, {}
        for day, a in bars:
            if a is not None and a == a:
                q.setdefault((day.year, (day.month - 1) // 3), []).append(a)
                m.setdefault((day.year, day.month), []).append(a)
        for day, a in bars:
            qv, mv = q.get((day.year, (day.month - 1) // 3)), m.get((day.year, day.month))
            want.append((p.fetch_id, a, p.ticker, sum(qv) / len(qv) if qv else None,
                         sum(mv) / len(mv) if mv else None, day.strftime("%Y%m%d")))
    assert as_multiset(jobs.stock_prices(spark, d).collect()) == as_multiset(want)


@pytest.mark.parametrize("sf", FOLDERS)
def test_payload_rejects(spark, sf):
    d = os.path.join(data_root(), sf)
    want = []
    for source, table, fn in [("facts", "fact_payloads", facts_doc), ("submissions", "submission_payloads",
                                                                      filings_doc),
                              ("chart", "chart_payloads", chart_doc)]:
        for p in read_input(spark, d, table).collect():
            reason, _ = fn(p.status, p.body)
            if reason:
                want.append((source, p.fetch_id, p.ticker, p.status, reason))
    assert as_multiset(jobs.payload_rejects(spark, d).collect()) == as_multiset(want)


@pytest.mark.parametrize("sf", FOLDERS)
def test_first_unit_mix(spark, sf):
    d = os.path.join(data_root(), sf)
    units, payloads_of, tickers_of = {}, {}, {}
    for p in read_input(spark, d, "fact_payloads").collect():
        _, ug = facts_doc(p.status, p.body)
        for concept, c in (ug or {}).items():
            u = c.get("units") if isinstance(c, dict) else None
            if isinstance(u, dict) and u:
                units.setdefault(concept, set()).add(next(iter(u)))
                payloads_of.setdefault(concept, set()).add(p.fetch_id)
                tickers_of.setdefault(concept, set()).add(p.ticker)
    want = [(c, sorted(u), len(payloads_of[c]), len(tickers_of[c]), len(u) > 1) for c, u in units.items()]
    assert as_multiset(jobs.first_unit_mix(spark, d).collect()) == as_multiset(want)
