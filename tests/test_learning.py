"""Model queries on built data whose answer is known (all rows are made up)."""

import datetime as dt
import math
import random

from finlake.operators.learning import concept_clusters, post_filing_direction_model, price_forecast

FILING_DDL = ("accessionNumber string, filingDate string, reportDate string, acceptanceDateTime string, act string, "
              "form string, fileNumber string, filmNumber string, items string, size bigint, isXBRL int, "
              "isInlineXBRL int, primaryDocument string, primaryDocDescription string, fileURL string, "
              "yearMonthDay string, ticker string")
FACT_DDL = ("finType string, label string, description string, end string, val double, accessionNumber string, "
            "fp string, form string, filed string, start string, yearMonthDay string, ticker string")
PRICE_DDL = "adjClose double, ticker string, yearMonthDay string"


def weekdays(start, n):
    d, out = start, []
    while len(out) < n:
        if d.weekday() < 5:
            out.append(d)
        d += dt.timedelta(days=1)
    return out


def test_direction_model_learns_form_signal_on_held_out_filings(spark):
    rng = random.Random(1)
    days = weekdays(dt.date(2018, 1, 1), 800)
    prices, filings, price, drift = [], [], 100.0, 0.0
    for i, d in enumerate(days):
        if i % 10 == 0 and i + 6 < len(days):
            form = rng.choice(["10-K", "8-K"])
            drift = 1.0 if form == "10-K" else -1.0
            filings.append((f"f-{i}", d.isoformat(), "", "", "", form, "", "", "", 1000, 1, 1, "", "", "",
                            d.strftime("%Y%m%d"), "AAA"))
        elif i % 10 == 6:
            drift = 0.0
        prices.append((price, "AAA", d.strftime("%Y%m%d")))
        price += drift
    f = spark.createDataFrame(filings, FILING_DDL)
    p = spark.createDataFrame(prices, PRICE_DDL)
    facts = spark.createDataFrame([], FACT_DDL)
    out = post_filing_direction_model(f, p, facts).collect()
    test = [r for r in out if r.split == "test"]
    assert len(out) == len(filings) and len(test) >= 10
    assert all(0.0 <= r.p_rise <= 1.0 for r in out)
    assert sum(r.predicted == r.rose for r in test) / len(test) >= 0.95


def test_price_forecast_follows_steady_growth(spark):
    days = weekdays(dt.date(2015, 1, 1), 1500)
    g = math.log(1.02) / 91.25
    rows = [(100.0 * math.exp(g * (d - days[0]).days), "AAA", d.strftime("%Y%m%d")) for d in days]
    p = spark.createDataFrame(rows, PRICE_DDL)
    (r,) = price_forecast(p, spark.createDataFrame([], FACT_DDL)).collect()
    assert r.forecast_quarter > r.last_quarter
    assert abs(r.forecast_mean / r.last_mean - 1.02) < 0.01


def test_concept_clusters_separate_disjoint_families(spark):
    rows = []
    for concept, label, tickers in [("RevenueA", "Revenue from sales", "abc"), ("RevenueB", "Revenue net", "abc"),
                                    ("DebtA", "Long term debt", "xyz"), ("DebtB", "Debt noncurrent", "xyz")]:
        for t in tickers:
            rows.append((concept, label, None, "2021-03-31", 1.0, "a-1", "Q1", "10-Q", "2021-05-01", None,
                         "20210331", t))
    out = {r.finType: r.cluster for r in concept_clusters(spark.createDataFrame(rows, FACT_DDL), k=2).collect()}
    assert out["RevenueA"] == out["RevenueB"] and out["DebtA"] == out["DebtB"] and out["RevenueA"] != out["DebtA"]


def test_direction_model_scores_filings_whose_outcome_is_unknown(spark):
    days = weekdays(dt.date(2018, 1, 1), 200)
    prices = [(100.0 + (i % 7), "AAA", d.strftime("%Y%m%d")) for i, d in enumerate(days)]
    filings = [(f"f-{i}", d.isoformat(), "", "", "", "8-K", "", "", "", 1000, 1, 1, "", "", "", d.strftime("%Y%m%d"), "AAA")
               for i, d in enumerate(days) if i % 9 == 0 or i > 196]
    out = post_filing_direction_model(spark.createDataFrame(filings, FILING_DDL), spark.createDataFrame(prices, PRICE_DDL),
                                      spark.createDataFrame([], FACT_DDL)).collect()
    assert len(out) == len(filings)
    unknown = [r for r in out if r.rose is None]
    assert unknown and all(r.split == "test" and 0 <= r.p_rise <= 1 for r in unknown)
