"""Small payload documents built for the tests.  All names, ids and values are made up."""

import json

FACTS_BODY = json.dumps({"cik": 1234, "entityName": "Alpha Inc", "facts": {
    "dei": {"Ignored": {"units": {"shares": [{"end": "2021-03-31", "val": 1}]}}},
    "us-gaap": {
        "Revenues": {"label": "Revenues", "description": "Sales.", "units": {
            "USD": [{"start": "2021-01-01", "end": "2021-03-31", "val": 500, "accn": "0000001234-21-000001",
                     "fy": 2021, "fp": "Q1", "form": "10-Q", "filed": "2021-05-03", "frame": "CY2021Q1"},
                    {"end": "2021-04-03", "val": 7, "accn": "0000001234-21-000001"}],
            "EUR": [{"start": "2021-01-01", "end": "2021-03-31", "val": 420, "accn": "0000001234-21-000001"}]}},
        "Assets": {"label": "Assets", "description": None, "units": {
            "USD": [{"end": "2021-03-31", "val": 9000, "accn": "0000001234-21-000001"}]}},
        "SharesFirst": {"label": "Shares", "units": {
            "shares": [{"end": "2021-03-31", "val": 100, "accn": "0000001234-21-000001"}],
            "USD": [{"end": "2021-03-31", "val": 5, "accn": "0000001234-21-000001"}]}},
        "NoUnits": {"label": "Empty", "units": {}},
    }}})

SUBMISSIONS_BODY = json.dumps({"cik": "1234", "name": "Alpha Inc", "filings": {"recent": {
    "accessionNumber": ["0000001234-21-000001", "0000001234-21-000002"],
    "filingDate": ["2021-05-03", "2021-06-01"], "reportDate": ["2021-03-31", ""],
    "acceptanceDateTime": ["2021-05-03T16:00:00.000Z", "2021-06-01T09:00:00.000Z"],
    "act": ["34", ""], "form": ["10-Q", "8-K"], "fileNumber": ["001-1", ""],
    "filmNumber": ["211", ""], "items": ["", "2.02"], "size": [1000, 200],
    "isXBRL": [1, 0], "isInlineXBRL": [1, 0], "primaryDocument": ["q1.htm", ""],
    "primaryDocDescription": ["10-Q", ""]}, "files": []}})

CHART_BODY = json.dumps({"chart": {"result": [{"meta": {"symbol": "AAA"},
    "timestamp": [1612189800, 1617024600, 1617111000, 1617197400, 1617283800],
    "indicators": {"quote": [{}], "adjclose": [{"adjclose": [10.0, 20.0, None, 30.0, 40.0]}]}}], "error": None}})

UNEQUAL_CHART_BODY = json.dumps({"chart": {"result": [{"timestamp": [1612189800, 1617024600, 1617111000],
    "indicators": {"adjclose": [{"adjclose": [10.0]}]}}], "error": None}})

CHART_ERROR_BODY = json.dumps({"chart": {"result": None, "error": {"code": "Not Found"}}})

SHORT_ARRAY_SUBMISSIONS = json.dumps({"filings": {"recent": {
    "accessionNumber": ["a-1", "a-2"], "filingDate": ["2021-05-03"], "reportDate": ["", ""],
    "acceptanceDateTime": ["", ""], "act": ["", ""], "form": ["8-K", "8-K"], "fileNumber": ["", ""],
    "filmNumber": ["", ""], "items": ["", ""], "size": [1, 2], "isXBRL": [0, 0], "isInlineXBRL": [0, 0],
    "primaryDocument": ["", ""], "primaryDocDescription": ["", ""]}}})

FETCH_DDL = "fetch_id bigint, ticker string, cik string, fetched_at timestamp_ntz, status int, body string"
CHART_DDL = ("fetch_id bigint, ticker string, fetched_at timestamp_ntz, period1 bigint, period2 bigint, "
             "interval string, status int, body string")
