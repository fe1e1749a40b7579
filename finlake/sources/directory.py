"""Company directory and index-constituent sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.functions.ids import pad_cik
from finlake.functions.text import html_cell_text, normalize_column_expr
from finlake.schemas import CONSTITUENT_FIELDS, conform_fields
from finlake.functions.duckdb_sql import pad10

# Declared schema of the ticker directory as a headed CSV file.
DIRECTORY_CSV_DDL = "cik_str BIGINT, ticker STRING, title STRING"

# Regexes over raw HTML.  Tag names are matched whole, so <thead> is not <th> and
# <tbody> is not <tr>.
_TABLE_RE = r"(?is)<table(?:\s[^>]*)?>(.*?)</table\s*>"
_ROW_RE = r"(?is)<tr(?:\s[^>]*)?>(.*?)</tr\s*>"
_CELL_RE = r"(?is)<t[hd](?:\s[^>]*)?>(.*?)</t[hd]\s*>"
_HEADER_CELL_RE = r"(?is)<th(?:\s[^>]*)?>"
_DATA_CELL_RE = r"(?is)<td(?:\s[^>]*)?>"


def ticker_directory(directory: DataFrame) -> DataFrame:
    """Directory entries -> ticker directory rows with the company id as 10-digit text.

    Repeated entries stay repeated; a ticker listed under two ids gives two rows.
    ``cik10D`` is null when the id has more than 10 digits or is null.
    """
    return directory.select("entry_key", "cik_str", "ticker", "title", pad_cik("cik_str").alias("cik10D"))


def index_constituents(pages: DataFrame) -> DataFrame:
    """Constituent rows from the first ``<table>`` of each fetched index page.

    Header cells name the columns (trimmed, spaces and hyphens -> ``_``).  Each data row
    gives one output row; cell text has tags removed, entities decoded and surrounding
    white space trimmed, and an empty cell is null.  ``CIK`` is padded to 10 characters.
    Pages without a table give nothing; repeats and re-fetched pages are kept.

    Columns: page_id, Symbol, Security, GICS_Sector, GICS_Sub_Industry,
    Headquarters_Location, Date_added, CIK, Founded.
    """
    table = F.regexp_extract(F.col("html"), _TABLE_RE, 1)
    has_table = F.col("html").rlike(_TABLE_RE)
    rows = F.regexp_extract_all(table, F.lit(_ROW_RE), 1)
    with_rows = pages.where(has_table).select("page_id", rows.alias("rows"))
    header_row = F.get(F.filter("rows", lambda r: r.rlike(_HEADER_CELL_RE)), 0)
    header = F.transform(F.regexp_extract_all(header_row, F.lit(_CELL_RE), 1),
                         lambda h: normalize_column_expr(html_cell_text(h)))
    data_rows = F.filter("rows", lambda r: r.rlike(_DATA_CELL_RE))
    exploded = with_rows.select("page_id", header.alias("header"), F.explode(data_rows).alias("row"))
    cells = F.transform(F.regexp_extract_all(F.col("row"), F.lit(_CELL_RE), 1), lambda c: html_cell_text(c))
    # Each wanted column takes the cell at its header's position; a missing header or a
    # short row gives null.
    def cell_of(name: str):
        pos = F.array_position(F.col("header"), F.lit(name))
        return F.when(pos > 0, F.get(F.col("cells"), (pos - 1).cast("int"))).alias(name)

    keyed = exploded.select("page_id", "header", cells.alias("cells"))
    out = keyed.select("page_id", *[cell_of(n) for n, _ in CONSTITUENT_FIELDS])
    return out.withColumn("CIK", pad_cik("CIK"))


def scan_directory_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the ticker directory from a headed CSV file, binding columns by header name.

    Every field is read as text under its header's name, then the declared columns are
    selected by name and cast to their declared types, so the file's column order does
    not matter and a missing column is an error.  Quoted fields keep commas, quotes and
    accented letters.  Columns: cik_str, ticker, title.
    """
    raw = (spark.read.option("header", True).option("inferSchema", False).option("multiLine", True)
           .option("escape", '"').option("encoding", "UTF-8").csv(path))
    fields = [f.strip().split(" ") for f in DIRECTORY_CSV_DDL.split(",")]
    return conform_fields(raw, [(n, t) for n, t in fields])


def write_directory_csv(directory: DataFrame, path: str) -> None:
    """Write the given directory columns as one headed CSV file, quoting where needed.

    Null titles are written as an empty unquoted field and empty strings as ``""`` so
    the two read back distinctly.
    """
    (directory.coalesce(1).write.mode("overwrite")
     .option("header", True).option("escape", '"').option("emptyValue", '""')
     .csv(path))

# --- reference SQL (DuckDB) -------------------------------------------------------------

TICKER_DIRECTORY_SQL = f"""
SELECT entry_key, cik_str, ticker, title, {pad10('cik_str')} AS cik10D FROM company_directory
"""
