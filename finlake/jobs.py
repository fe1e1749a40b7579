"""Ready-to-run jobs over a data folder.

Every job takes a SparkSession and the folder holding the input tables (one
``<name>.parquet`` per table) and returns a lazy DataFrame; nothing is collected.  Input
tables:

* raw feeds -- ``company_directory``, ``index_pages``, ``fact_payloads``,
  ``submission_payloads``, ``chart_payloads``, ``load_requests``;
* stored tables written by earlier loads -- ``reported_facts`` (facts),
  ``filing_index`` (filings) and ``daily_prices`` (adjusted closes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.functions.dates import register_format_date_key
from finlake.lake import Lake, scratch_root
from finlake.operators import companies, facts, filings, history, joins, models, prices, screening
from finlake.operators.graphs import company_groups as _company_groups
from finlake.schemas import conform
from finlake.sources import directory, payloads
from finlake.sources.tables import EXAMPLE_QUERY_SQL, read_input, register_views as _register_views

# Defaults of the parameterised jobs.
DEFAULT_REGRESSION_CONCEPT = "EarningsPerShareBasic"
DEFAULT_EARNINGS_CONCEPT = "EarningsPerShareBasic"
DEFAULT_SHARES_CONCEPT = "SharesOutstanding"
DEFAULT_WIDE_CONCEPTS = ("EarningsPerShareBasic", "SharesOutstanding", "NetAssets")


def _facts(spark, d):
    return read_input(spark, d, "reported_facts")


def _filings(spark, d):
    return read_input(spark, d, "filing_index")


def _prices(spark, d):
    return read_input(spark, d, "daily_prices")


def _constituents(spark, d):
    return directory.index_constituents(read_input(spark, d, "index_pages"))


def _stored(spark, d) -> dict[str, DataFrame]:
    return {"reported_facts": _facts(spark, d), "filing_index": _filings(spark, d), "daily_prices": _prices(spark, d)}


# --- joins -------------------------------------------------------------------------------

def facts_prices_filings(spark: SparkSession, data_dir: str, ticker: str | None = None) -> DataFrame:
    """Each stored fact with that day's price and its filing's link (optionally one ticker)."""
    return joins.facts_prices_filings(_facts(spark, data_dir), _prices(spark, data_dir), _filings(spark, data_dir),
                                      ticker)


def facts_with_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored fact with the same day's stored close."""
    return joins.facts_with_prices(_facts(spark, data_dir), _prices(spark, data_dir))


def facts_with_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored fact with the stored filing that reported it."""
    return joins.facts_with_filings(_facts(spark, data_dir), _filings(spark, data_dir))


def preview(spark: SparkSession, data_dir: str, n: int = 5, ticker: str | None = None) -> DataFrame:
    """A few rows of the facts, prices and filings join, in no defined order."""
    return joins.preview(facts_prices_filings(spark, data_dir, ticker), n)


def fact_price_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored fact with the last stored close on or before its date."""
    return joins.fact_price_asof(_facts(spark, data_dir), _prices(spark, data_dir))


def lookup_cik(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each load request's ticker resolved to its company id."""
    return joins.lookup_cik(read_input(spark, data_dir, "load_requests"), read_input(spark, data_dir,
                                                                                     "company_directory"))


def prices_in_filing_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored prices inside their ticker's filing date span."""
    return joins.prices_in_filing_range(_prices(spark, data_dir), _filings(spark, data_dir))


def market_value_at_period_end(spark: SparkSession, data_dir: str,
                               concept: str = "SharesOutstanding") -> DataFrame:
    """Shares outstanding times the last close on or before each period end."""
    lv = facts.latest_fact_values(_facts(spark, data_dir))
    return joins.market_value_at_period_end(lv, _prices(spark, data_dir), concept)


# --- prices ------------------------------------------------------------------------------

def quarter_mean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored prices with their calendar-quarter mean close."""
    return prices.quarter_mean_price(_prices(spark, data_dir))


def month_mean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored prices with their calendar-month mean close."""
    return prices.month_mean_price(_prices(spark, data_dir))


def monthly_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker and month: first, last, low, high, mean close and day count."""
    return prices.monthly_price_summary(_prices(spark, data_dir))


def rolling_mean_price(spark: SparkSession, data_dir: str, window: int = 20) -> DataFrame:
    """Trailing mean close over the last ``window`` trading days."""
    return prices.rolling_mean_price(_prices(spark, data_dir), window)


def price_gaps(spark: SparkSession, data_dir: str, max_days: int = 5) -> DataFrame:
    """Holes longer than ``max_days`` in each ticker's price history."""
    return prices.price_gaps(_prices(spark, data_dir), max_days)


def price_volatility_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly volatility of daily log returns."""
    return prices.price_volatility_by_quarter(_prices(spark, data_dir))


def price_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """A price for every weekday of each ticker's span."""
    return prices.price_forward_fill(_prices(spark, data_dir))


def sector_daily_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-weight daily price index per sector."""
    return prices.sector_daily_index(_constituents(spark, data_dir), _prices(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile close per ticker and quarter."""
    return prices.approx_price_quantiles(_prices(spark, data_dir))


def filing_price_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share price change over the five trading days after each filing."""
    return prices.filing_price_reaction(_filings(spark, data_dir), _prices(spark, data_dir))


# --- facts -------------------------------------------------------------------------------

def latest_fact_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recently filed value of every reported period."""
    return facts.latest_fact_values(_facts(spark, data_dir))


def restated_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods whose reported value changed between filings."""
    return facts.restated_facts(_facts(spark, data_dir))


def annual_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year growth of annual figures."""
    return facts.annual_growth(_facts(spark, data_dir))


def concept_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How widely each concept is reported."""
    return facts.concept_coverage(_facts(spark, data_dir))


def concept_wide_table(spark: SparkSession, data_dir: str,
                       concepts: tuple[str, str, str] = DEFAULT_WIDE_CONCEPTS) -> DataFrame:
    """Three concepts side by side per ticker and date key."""
    return facts.concept_wide_table(_facts(spark, data_dir), concepts)


def quarterly_fundamentals_vs_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly figures beside their end quarter's mean share price."""
    return facts.quarterly_fundamentals_vs_price(_facts(spark, data_dir), _prices(spark, data_dir))


def fact_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """z-scores of current values against each ticker's and concept's history."""
    return facts.fact_anomaly_scores(_facts(spark, data_dir))


def shares_outstanding_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in reported shares outstanding between consecutive instants per ticker."""
    return facts.shares_outstanding_changes(_facts(spark, data_dir))


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored facts stacked with freshly decoded facts by column name."""
    decoded = payloads.decode_company_facts(payloads.read_payloads(spark, data_dir, "fact_payloads"))
    return facts.union_batches(_facts(spark, data_dir), decoded)


def sampled_facts(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A uniform random sample of stored facts."""
    return facts.sampled_facts(_facts(spark, data_dir), fraction, seed)


def price_fundamental_regression(spark: SparkSession, data_dir: str,
                                 concept: str = DEFAULT_REGRESSION_CONCEPT) -> DataFrame:
    """Per ticker least-squares fit of quarter mean price on a quarterly figure."""
    return models.price_fundamental_regression(_facts(spark, data_dir), _prices(spark, data_dir), concept)


def post_filing_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted direction of the price in the five trading days after each filing."""
    from finlake.operators.learning import post_filing_direction_model as run
    return run(_filings(spark, data_dir), _prices(spark, data_dir), _facts(spark, data_dir))


def price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-quarter mean price forecast per ticker."""
    from finlake.operators.learning import price_forecast as run
    return run(_prices(spark, data_dir), _facts(spark, data_dir))


def concept_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concepts clustered by reporting companies and label words."""
    from finlake.operators.learning import concept_clusters as run
    return run(_facts(spark, data_dir))


# --- filings and load state -------------------------------------------------------------

def fact_filing_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts reported per stored filing; filings whose facts never loaded show 0."""
    return filings.fact_filing_coverage(_filings(spark, data_dir), _facts(spark, data_dir))


def filing_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amended reports with the original filing and how many facts they changed."""
    return filings.filing_amendments(_filings(spark, data_dir), _facts(spark, data_dir))


def filing_date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest and earliest valid filing date per ticker."""
    return filings.filing_date_bounds(_filings(spark, data_dir))


def ticker_bookmark(spark: SparkSession, data_dir: str, ticker: str | None = None) -> DataFrame:
    """One ticker's filing date bounds (default: the ticker with the most stored filings)."""
    f = _filings(spark, data_dir)
    if ticker is None:
        top = f.groupBy("ticker").count().orderBy(F.desc("count"), "ticker").limit(1).collect()
        ticker = top[0]["ticker"] if top else ""
    return filings.ticker_bookmark(f, ticker)


def ingested_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tickers present in each stored table."""
    return filings.ingested_tickers(_stored(spark, data_dir))


def pending_filing_tickers(spark: SparkSession, data_dir: str, tickers: list[str] | None = None) -> DataFrame:
    """Requested constituents with no stored filings yet."""
    return filings.pending_filing_tickers(_constituents(spark, data_dir), _filings(spark, data_dir), tickers)


def pending_price_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers with stored filings and no stored prices, with their filing span."""
    return filings.pending_price_tickers(_filings(spark, data_dir), _prices(spark, data_dir))


def filings_by_form_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct filings per form and filing month."""
    return filings.filings_by_form_month(_filings(spark, data_dir))


def filing_lag_by_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from report period to filing, per form."""
    return filings.filing_lag_by_form(_filings(spark, data_dir))


def filer_agent_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filings and tickers per filer id and year."""
    return filings.filer_agent_activity(_filings(spark, data_dir))


def approx_filers_per_form_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct tickers per form and year."""
    return filings.approx_filers_per_form_year(_filings(spark, data_dir))


def approx_distinct_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct concepts per ticker."""
    return models.approx_distinct_concepts(_facts(spark, data_dir))


def approx_heavy_tickers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The tickers holding the most stored fact rows."""
    return models.approx_heavy_tickers(_facts(spark, data_dir), k)


def duplicate_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows stored more than once, per stored table."""
    return filings.duplicate_row_audit(_stored(spark, data_dir))


def format_date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct date keys of the stored tables as ``yyyy-MM-dd``, through the SQL function."""
    keys = filings.format_date_keys(list(_stored(spark, data_dir).values())).select("yearMonthDay")
    fn = register_format_date_key(spark)
    return keys.select("yearMonthDay", F.call_function(fn, F.col("yearMonthDay")).alias("iso_date"))


# --- directory and constituents ----------------------------------------------------------

def point_in_time_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every figure as it was known at each month end."""
    return history.point_in_time_panel(_facts(spark, data_dir))


def price_earnings_history(spark: SparkSession, data_dir: str, concept: str = DEFAULT_EARNINGS_CONCEPT) -> DataFrame:
    """Each ticker's price-earnings ratio on every trading day, from the earnings filed by then."""
    return history.price_earnings_history(_facts(spark, data_dir), _prices(spark, data_dir), concept)


def value_quintile_returns(spark: SparkSession, data_dir: str, concept: str = DEFAULT_EARNINGS_CONCEPT) -> DataFrame:
    """Next-quarter returns of five portfolios sorted by earnings yield, each quarter."""
    return history.value_quintile_returns(_facts(spark, data_dir), _prices(spark, data_dir), concept)


def company_screener(spark: SparkSession, data_dir: str, earnings: str = DEFAULT_EARNINGS_CONCEPT,
                     shares: str = DEFAULT_SHARES_CONCEPT) -> DataFrame:
    """One line for each index constituent: last filing and price, return, earnings and market value."""
    return screening.company_screener(_constituents(spark, data_dir), _filings(spark, data_dir), _prices(spark, data_dir),
                                      _facts(spark, data_dir), earnings, shares)


def growth_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per concept, how its annual growth moves with the share price."""
    return screening.growth_return_correlation(_facts(spark, data_dir), _prices(spark, data_dir))


def standalone_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every figure per single quarter, derived from longer periods where it is not reported."""
    return facts.standalone_quarters(_facts(spark, data_dir))


def ticker_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directory entries with the padded company id."""
    return directory.ticker_directory(read_input(spark, data_dir, "company_directory"))


def index_constituents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Constituent rows of the fetched index pages."""
    return _constituents(spark, data_dir)


def share_class_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies listed under several tickers."""
    return companies.share_class_tickers(read_input(spark, data_dir, "company_directory"))


def directory_constituent_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Constituents missing from, or disagreeing with, the ticker directory."""
    td = directory.ticker_directory(read_input(spark, data_dir, "company_directory"))
    return companies.directory_constituent_mismatch(_constituents(spark, data_dir), td)


def filter_ticker_list(spark: SparkSession, data_dir: str, list_id: int | None = None) -> DataFrame:
    """Constituents named by a load request list (default: every constituent)."""
    return companies.filter_ticker_list(_constituents(spark, data_dir), read_input(spark, data_dir, "load_requests"),
                                        list_id)


def company_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers grouped through shared company ids and shared filings."""
    return _company_groups(read_input(spark, data_dir, "company_directory"), _filings(spark, data_dir))


# --- payload decoders --------------------------------------------------------------------

def company_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded company-facts payloads."""
    return payloads.decode_company_facts(payloads.read_payloads(spark, data_dir, "fact_payloads"))


def company_facts_narrow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded company-facts payloads in the narrow layout."""
    return payloads.decode_company_facts_narrow(payloads.read_payloads(spark, data_dir, "fact_payloads"))


def decoded_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded submission payloads."""
    return payloads.decode_filings(payloads.read_payloads(spark, data_dir, "submission_payloads"))


def stock_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded price-chart payloads with quarter and month means."""
    return payloads.decode_stock_prices(payloads.read_payloads(spark, data_dir, "chart_payloads"))


def _feeds(spark, d):
    return (payloads.read_payloads(spark, d, "fact_payloads"), payloads.read_payloads(spark, d, "submission_payloads"),
            payloads.read_payloads(spark, d, "chart_payloads"))


def payload_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the payloads that the decoders cannot use to a quarantine table, and read it back."""
    lake = Lake(spark, scratch_root(spark, "quarantine"))
    lake.append_new(payloads.payload_rejects(*_feeds(spark, data_dir)), "payload_rejects", ["source", "fetch_id"])
    return lake.read("payload_rejects")


def payload_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and ticker, how recent the latest usable payload is."""
    return payloads.payload_freshness(*_feeds(spark, data_dir))


def first_unit_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concepts whose first listed unit differs between payloads."""
    return payloads.first_unit_mix(payloads.read_payloads(spark, data_dir, "fact_payloads"))


def payload_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable and failed payload counts per source and reason."""
    return payloads.payload_quality_report(*_feeds(spark, data_dir))


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded facts in the stored facts table's declared layout."""
    return conform(company_facts(spark, data_dir), "company_facts")


def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the stored tables as SQL views and run the example query there."""
    _register_views({"company_facts": _facts(spark, data_dir), "stock_prices": _prices(spark, data_dir),
                     "SEC_filings": _filings(spark, data_dir)})
    return spark.sql(EXAMPLE_QUERY_SQL)


# --- writes ------------------------------------------------------------------------------
# These jobs write to a new folder under the session's checkpoint folder (shared storage
# on a cluster) and return what the written location then holds.

def load_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the ticker directory and constituents tables; return the new directory."""
    from finlake.plans.loads import load_dimensions as run
    lake = Lake(spark, scratch_root(spark, "lake"))
    return run(lake, read_input(spark, data_dir, "company_directory"), read_input(spark, data_dir, "index_pages"))


def write_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored prices unpartitioned in overwrite mode, then again in append mode."""
    lake = Lake(spark, scratch_root(spark, "lake"))
    p = _prices(spark, data_dir)
    lake.write_table(p, "daily_prices", mode="overwrite")
    lake.write_table(p, "daily_prices", mode="append")
    return lake.read("daily_prices")


def write_compact(spark: SparkSession, data_dir: str, num_files: int = 1) -> DataFrame:
    """Write the ticker directory as exactly ``num_files`` files, replacing earlier contents."""
    lake = Lake(spark, scratch_root(spark, "lake"))
    td = directory.ticker_directory(read_input(spark, data_dir, "company_directory"))
    lake.write_compact(td, "ticker_directory", num_files)
    return lake.read("ticker_directory")


def write_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the stored facts twice to a ticker-partitioned location, without deduplication."""
    lake = Lake(spark, scratch_root(spark, "lake"))
    f = _facts(spark, data_dir)
    lake.write_partitioned(f, "reported_facts", mode="append")
    lake.write_partitioned(f, "reported_facts", mode="append")
    return lake.read("reported_facts")


def request_plan(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Request addresses per directory ticker, chart bounds from stored filing dates."""
    from finlake.plans.requests import request_plan as plan
    return plan(read_input(spark, data_dir, "company_directory"), _filings(spark, data_dir), as_of)


def job_names() -> list[str]:
    """Names of the jobs defined in this module."""
    import inspect
    import sys
    module = sys.modules[__name__]
    return sorted(n for n, f in inspect.getmembers(module, inspect.isfunction)
                  if f.__module__ == __name__ and not n.startswith("_") and n != "job_names")
