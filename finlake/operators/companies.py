"""Company directory and index-constituent operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finlake.functions.ids import pad_cik
from finlake.functions.duckdb_sql import pad10


def share_class_tickers(directory: DataFrame) -> DataFrame:
    """Companies listed under at least two distinct tickers, with the sorted ticker list.

    Collecting a company's tickers is bounded by the number of share classes it has.
    """
    g = directory.groupBy("cik_str").agg(F.array_sort(F.collect_set("ticker")).alias("tickers"))
    return g.select("cik_str", pad_cik("cik_str").alias("cik10D"), "tickers",
                    F.size("tickers").alias("n_tickers")).where(F.col("n_tickers") >= 2)


def directory_constituent_mismatch(constituents: DataFrame, ticker_dir: DataFrame) -> DataFrame:
    """Constituent (Symbol, CIK) pairs that disagree with the ticker directory.

    ``unknown_symbol``: no directory row has that ticker; ``cik_mismatch``: some do but
    none has that padded id (or the CIK is null).  ``directory_cik`` is the smallest
    padded id the directory gives the ticker.
    """
    pairs = constituents.select("Symbol", "CIK").distinct()
    d = ticker_dir.select(F.col("ticker").alias("Symbol"), "cik10D")
    per_ticker = d.groupBy("Symbol").agg(F.min("cik10D").alias("directory_cik"))
    exact = d.where(F.col("cik10D").isNotNull()).select("Symbol", F.col("cik10D").alias("CIK")).distinct() \
        .withColumn("_match", F.lit(True))
    j = pairs.join(per_ticker, pairs["Symbol"].eqNullSafe(per_ticker["Symbol"]), "left") \
        .select(pairs["Symbol"], pairs["CIK"], per_ticker["directory_cik"],
                per_ticker["Symbol"].isNotNull().alias("_known"))
    j = j.join(exact, ["Symbol", "CIK"], "left")
    issue = F.when(~F.col("_known"), F.lit("unknown_symbol")) \
        .when(F.col("_match").isNull(), F.lit("cik_mismatch"))
    return j.select("Symbol", "CIK", "directory_cik", issue.alias("issue")).where(F.col("issue").isNotNull())


def filter_ticker_list(constituents: DataFrame, requests: DataFrame, list_id: int | None = None) -> DataFrame:
    """Constituent rows whose Symbol some ticker of the request list names, exactly.

    A semi join, so a ticker listed twice does not repeat rows.  With no list, all rows.
    """
    if list_id is None:
        return constituents
    wanted = requests.where(F.col("list_id") == F.lit(list_id)).select(F.col("ticker").alias("Symbol"))
    return constituents.join(wanted, "Symbol", "left_semi").select(*constituents.columns)

# --- reference SQL (DuckDB) -------------------------------------------------------------

SHARE_CLASS_TICKERS_SQL = f"""
SELECT cik_str, {pad10('cik_str')} AS cik10D, list_sort(list(DISTINCT ticker)) AS tickers,
       count(DISTINCT ticker)::INT AS n_tickers
FROM company_directory GROUP BY cik_str HAVING count(DISTINCT ticker) >= 2
"""
