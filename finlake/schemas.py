"""Declared schemas of the stored tables and of the raw payload documents.

Stored tables keep the column names and text dates that ad-hoc SQL over them expects.
:func:`conform` gives any DataFrame a table's declared names, order and types, binding by
*name*; a missing declared column is an error rather than a silent column of nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _ddl(fields: list[tuple[str, str]]) -> str:
    return ", ".join(f"`{n}` {t}" for n, t in fields)


FACT_FIELDS = [
    ("finType", "STRING"), ("label", "STRING"), ("description", "STRING"), ("end", "STRING"),
    ("val", "DOUBLE"), ("accessionNumber", "STRING"), ("fp", "STRING"), ("form", "STRING"),
    ("filed", "STRING"), ("start", "STRING"), ("monthWindow", "INT"), ("yearMonthDay", "STRING"),
    ("ticker", "STRING"),
]
FILING_FIELDS = [
    ("accessionNumber", "STRING"), ("filingDate", "STRING"), ("reportDate", "STRING"),
    ("acceptanceDateTime", "STRING"), ("act", "STRING"), ("form", "STRING"), ("fileNumber", "STRING"),
    ("filmNumber", "STRING"), ("items", "STRING"), ("size", "BIGINT"), ("isXBRL", "INT"),
    ("isInlineXBRL", "INT"), ("primaryDocument", "STRING"), ("primaryDocDescription", "STRING"),
    ("fileURL", "STRING"), ("yearMonthDay", "STRING"), ("ticker", "STRING"),
]
PRICE_FIELDS = [
    ("adjClose", "DOUBLE"), ("ticker", "STRING"), ("quarter_meanADJclose", "DOUBLE"),
    ("month_meanADJclose", "DOUBLE"), ("yearMonthDay", "STRING"),
]
TICKER_DIRECTORY_FIELDS = [("cik_str", "BIGINT"), ("ticker", "STRING"), ("title", "STRING"), ("cik10D", "STRING")]
CONSTITUENT_FIELDS = [
    ("Symbol", "STRING"), ("Security", "STRING"), ("GICS_Sector", "STRING"), ("GICS_Sub_Industry", "STRING"),
    ("Headquarters_Location", "STRING"), ("Date_added", "STRING"), ("CIK", "STRING"), ("Founded", "STRING"),
]
DIRECTORY_FIELDS = [("entry_key", "STRING"), *TICKER_DIRECTORY_FIELDS]
REJECT_FIELDS = [("source", "STRING"), ("fetch_id", "BIGINT"), ("ticker", "STRING"), ("status", "INT"),
                 ("reason", "STRING")]

# Stored facts as earlier loads wrote them: the facts layout without monthWindow.
STORED_FACT_FIELDS = [f for f in FACT_FIELDS if f[0] != "monthWindow"]
STORED_FACT_COLUMNS = [n for n, _ in STORED_FACT_FIELDS]
# The three-column daily price layout of earlier loads (no means).
STORED_PRICE_FIELDS = [("adjClose", "DOUBLE"), ("ticker", "STRING"), ("yearMonthDay", "STRING")]
STORED_PRICE_COLUMNS = [n for n, _ in STORED_PRICE_FIELDS]

# Stored table name -> (declared fields, partition column or None).  The names are the
# ones ad-hoc SQL uses as view names.
TABLES: dict[str, tuple[list[tuple[str, str]], str | None]] = {
    "company_facts": (FACT_FIELDS, "ticker"),
    "SEC_filings": (FILING_FIELDS, "ticker"),
    "stock_prices": (PRICE_FIELDS, "ticker"),
    "ticker_sec": (TICKER_DIRECTORY_FIELDS, None),
    "spy500": (CONSTITUENT_FIELDS, None),
    "payload_rejects": (REJECT_FIELDS, None),
    # Current tables kept by the streaming upserts: the decoded rows plus the fetch
    # order of the payload they came from, which decides later merges.  A batch touches most
    # tickers, so these are partitioned by a bucket of the ticker: a write replaces few folders.
    "stream_prices": ([("ticker", "STRING"), ("yearMonthDay", "STRING"), ("adjClose", "DOUBLE"),
                       ("fetch_id", "BIGINT"), ("fetched_at", "TIMESTAMP_NTZ"), ("bucket", "INT")], "bucket"),
    "stream_filings": ([("fetch_id", "BIGINT"), *FILING_FIELDS, ("fetched_at", "TIMESTAMP_NTZ"), ("pos", "INT"),
                        ("bucket", "INT")], "bucket"),
    "stream_facts": ([("fetch_id", "BIGINT"), *[f for f in FACT_FIELDS], ("fetched_at", "TIMESTAMP_NTZ"),
                      ("concept_pos", "INT"), ("obs_pos", "INT"), ("bucket", "INT")], "bucket"),
    # Layouts of earlier loads and of the directory with its entry keys.
    "reported_facts": (STORED_FACT_FIELDS, "ticker"),
    "daily_prices": (STORED_PRICE_FIELDS, None),
    "ticker_directory": (DIRECTORY_FIELDS, None),
}

# Upsert keys of the keyed tables.  Null-safe equality applies (a null start matches a
# null start).
KEYS = {
    "company_facts": ["ticker", "finType", "accessionNumber", "start", "end"],
    "SEC_filings": ["ticker", "accessionNumber"],
    "stock_prices": ["ticker", "yearMonthDay"],
}


def table_schema(name: str) -> StructType:
    fields, _ = TABLES[name]
    return StructType.fromDDL(_ddl(fields))


def table_ddl(name: str) -> str:
    return _ddl(TABLES[name][0])


def conform_fields(df: DataFrame, fields: list[tuple[str, str]]) -> DataFrame:
    """Select ``fields`` from ``df`` by name, in declared order, cast to declared types.

    Raises ``ValueError`` naming every declared column that ``df`` lacks.
    """
    present = set(df.columns)
    missing = [n for n, _ in fields if n not in present]
    if missing:
        raise ValueError(f"missing declared columns: {missing}")
    return df.select(*[F.col(f"`{n}`").cast(t).alias(n) for n, t in fields])


def conform(df: DataFrame, table: str) -> DataFrame:
    """Give ``df`` the stored table's declared columns (see :func:`conform_fields`)."""
    return conform_fields(df, TABLES[table][0])


# ---------------------------------------------------------------------------------------
# Payload document schemas.  Only the fields that the decoders read are declared, so the
# JSON parser skips everything else.  Concept and unit objects are maps, which keep the
# document order of their keys (the first unit of a concept is the one that counts).
# ---------------------------------------------------------------------------------------

OBSERVATION_DDL = (
    "struct<start: string, `end`: string, val: double, accn: string, fy: int, fp: string, "
    "form: string, filed: string, frame: string>"
)
# Two-stage reading of a facts document: first each us-gaap concept as raw JSON text
# (the parser only tokenises and copies), then each concept on its own.  Concept rows
# of one large document can then be spread over many tasks before the costly parse.
FACTS_OUTLINE_DDL = "facts struct<`us-gaap`: map<string, string>>"
CONCEPT_DDL = f"label string, description string, units map<string, array<{OBSERVATION_DDL}>>"
FILING_ARRAYS = [
    ("accessionNumber", "string"), ("filingDate", "string"), ("reportDate", "string"),
    ("acceptanceDateTime", "string"), ("act", "string"), ("form", "string"), ("fileNumber", "string"),
    ("filmNumber", "string"), ("items", "string"), ("size", "bigint"), ("isXBRL", "int"),
    ("isInlineXBRL", "int"), ("primaryDocument", "string"), ("primaryDocDescription", "string"),
]
SUBMISSIONS_DOC_DDL = "filings struct<recent: struct<" + ", ".join(
    f"`{n}`: array<{t}>" for n, t in FILING_ARRAYS) + ">>"
CHART_DOC_DDL = (
    "chart struct<result: array<struct<timestamp: array<bigint>, "
    "indicators: struct<adjclose: array<struct<adjclose: array<double>>>>>>>"
)
CORRUPT_COLUMN = "_corrupt_record"
