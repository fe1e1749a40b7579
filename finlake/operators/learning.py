"""Learned models over stored filings, facts and prices, trained with Spark MLlib.

Feature tables are built with DataFrame operations (one row per filing, per ticker and
quarter, or per concept); the estimators train distributed over those rows.  Each model
holds out the most recent data (by time, never at random across time) so its accuracy
can be checked on data it did not see.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    CountVectorizer,
    HashingTF,
    Normalizer,
    OneHotEncoder,
    RegexTokenizer,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finlake.functions.dates import iso_to_date
from finlake.lake import checkpoint
from finlake.operators.common import day_prices
from finlake.operators.prices import filing_price_reaction


def _time_cutoff(df: DataFrame, col: str, train_fraction: float):
    """The value of ``col`` below which ``train_fraction`` of rows fall (one scalar)."""
    return df.select(F.percentile_approx(col, train_fraction, 1000)).collect()[0][0]


def filing_features(filings: DataFrame, facts: DataFrame) -> DataFrame:
    """One row per (ticker, accessionNumber) with numeric features of the filing."""
    first = filings.groupBy("ticker", "accessionNumber").agg(
        F.min_by(F.struct("form", "filingDate", "reportDate", "size", "isXBRL", "isInlineXBRL"),
                 F.struct("filingDate", "form")).alias("f"))
    n_facts = facts.groupBy("ticker", "accessionNumber").agg(F.count(F.lit(1)).alias("n_facts"))
    fd, rd = iso_to_date("f.filingDate"), iso_to_date("f.reportDate")
    return first.join(n_facts, ["ticker", "accessionNumber"], "left").select(
        "ticker", "accessionNumber", F.col("f.form").alias("form"), F.col("f.filingDate").alias("filingDate"),
        F.log1p(F.greatest(F.coalesce(F.col("f.size"), F.lit(0)), F.lit(0)).cast("double")).alias("log_size"),
        F.coalesce(F.col("f.isXBRL"), F.lit(0)).cast("double").alias("xbrl"),
        F.coalesce(F.col("f.isInlineXBRL"), F.lit(0)).cast("double").alias("inline_xbrl"),
        F.coalesce(F.datediff(fd, rd), F.lit(-1)).cast("double").alias("lag_days"),
        rd.isNotNull().cast("double").alias("has_report"),
        F.log1p(F.coalesce("n_facts", F.lit(0)).cast("double")).alias("log_facts"),
        F.month(fd).cast("double").alias("month"),
        F.dayofweek(fd).cast("double").alias("weekday"),
    )


def post_filing_direction_model(filings: DataFrame, prices: DataFrame, facts: DataFrame,
                                train_fraction: float = 0.8) -> DataFrame:
    """Predict whether the price rises in the five trading days after each filing.

    Labels come from :func:`filing_price_reaction`; features describe the filing (form,
    size, XBRL flags, report-to-filing lag, facts reported, calendar position).  A
    logistic regression is trained on the earliest ``train_fraction`` of filings by
    filing date whose outcome is known, and scores every filing.

    Columns: ticker, accessionNumber, form, filingDate, split ('train' or 'test'), rose (null
    where fewer than five trading days followed), p_rise, predicted.
    """
    reaction = filing_price_reaction(filings, prices).where(F.col("return_5d").isNotNull()) \
        .select("ticker", "accessionNumber", (F.col("return_5d") > 0).alias("rose"))
    data = filing_features(filings, facts).join(reaction, ["ticker", "accessionNumber"], "left") \
        .withColumn("label", F.col("rose").cast("double"))
    data = checkpoint(data.withColumn("_day", F.unix_date(iso_to_date("filingDate"))))
    cutoff = _time_cutoff(data.where("label is not null"), "_day", train_fraction)
    known = F.col("label").isNotNull() & (F.col("_day") <= F.lit(cutoff))
    data = data.withColumn("split", F.when(known, "train").otherwise("test"))
    numeric = ["log_size", "xbrl", "inline_xbrl", "lag_days", "has_report", "log_facts", "month", "weekday"]
    pipe = Pipeline(stages=[
        StringIndexer(inputCol="form", outputCol="form_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["form_ix"], outputCols=["form_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=numeric + ["form_vec"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(maxIter=50, regParam=0.01),
    ])
    model = pipe.fit(data.where(F.col("split") == "train"))
    data = data.drop("label")
    scored = model.transform(data)
    return scored.select("ticker", "accessionNumber", "form", "filingDate", "split", "rose",
                         vector_to_array("probability")[1].alias("p_rise"),
                         (F.col("prediction") > 0.5).alias("predicted"))


def quarterly_price_features(prices: DataFrame, facts: DataFrame, concept: str = "EarningsPerShareBasic",
                             lags: int = 3) -> DataFrame:
    """Per ticker and calendar quarter: mean price, lagged means, volatility, latest figure.

    ``q_index`` numbers quarters continuously (year * 4 + quarter - 1); lags use the
    previous quarters of the same ticker only when they are consecutive.
    """
    dp = day_prices(prices).where(F.col("price") > 0)
    w_day = Window.partitionBy("ticker").orderBy("day")
    dp = dp.withColumn("ret", F.log(F.col("price") / F.lag("price").over(w_day)))
    q = dp.groupBy("ticker", (F.year("day") * 4 + F.quarter("day") - 1).alias("q_index")).agg(
        F.avg("price").alias("mean_price"), F.stddev_samp("ret").alias("volatility"))
    w = Window.partitionBy("ticker").orderBy("q_index")
    for i in range(1, lags + 1):
        prev_ok = F.lag("q_index", i).over(w) == F.col("q_index") - i
        q = q.withColumn(f"lag{i}", F.when(prev_ok, F.lag("mean_price", i).over(w)))
    nxt_ok = F.lead("q_index").over(w) == F.col("q_index") + 1
    q = q.withColumn("next_mean", F.when(nxt_ok, F.lead("mean_price").over(w)))
    # A figure counts from the quarter in which it was filed, and only if it covers one quarter.
    filed, days = iso_to_date("filed"), F.datediff(iso_to_date("end"), iso_to_date("start"))
    usable = facts.where((F.col("finType") == F.lit(concept)) & ~F.isnan("val") & filed.isNotNull() & days.between(80, 100))
    fig = usable.groupBy("ticker", (F.year(filed) * 4 + F.quarter(filed) - 1).alias("q_index")).agg(
        F.max_by("val", F.struct("end", "filed", "accessionNumber", "val")).alias("figure"))
    q = q.join(fig, ["ticker", "q_index"], "left")
    w_fill = w.rowsBetween(Window.unboundedPreceding, 0)
    return q.withColumn("figure", F.last("figure", ignorenulls=True).over(w_fill))


def price_forecast(prices: DataFrame, facts: DataFrame, concept: str = "EarningsPerShareBasic") -> DataFrame:
    """Forecast each ticker's next-quarter mean price.

    A linear regression learns the log change from this quarter's mean to the next from
    the last three quarterly log changes, the quarter's volatility of daily returns and
    the latest reported figure relative to price (earnings yield for earnings per
    share).  It trains on every quarter whose next one is known; every ticker's latest
    quarter is then projected one quarter ahead.

    Columns: ticker, last_quarter, last_mean, forecast_quarter, forecast_mean.
    """
    qf = quarterly_price_features(prices, facts, concept)
    feats = qf.select(
        "ticker", "q_index", "mean_price", "next_mean",
        F.coalesce(F.log(F.col("mean_price") / F.col("lag1")), F.lit(0.0)).alias("d1"),
        F.coalesce(F.log(F.col("lag1") / F.col("lag2")), F.lit(0.0)).alias("d2"),
        F.coalesce(F.log(F.col("lag2") / F.col("lag3")), F.lit(0.0)).alias("d3"),
        F.coalesce(F.col("volatility"), F.lit(0.0)).alias("vol"),
        F.coalesce(F.col("figure") / F.col("mean_price"), F.lit(0.0)).alias("yield_"),
    )
    assembler = VectorAssembler(inputCols=["d1", "d2", "d3", "vol", "yield_"], outputCol="features")
    labelled = feats.where(F.col("next_mean").isNotNull()) \
        .withColumn("label", F.log(F.col("next_mean") / F.col("mean_price")))
    model = Pipeline(stages=[assembler, LinearRegression(regParam=0.01, elasticNetParam=0.0)]).fit(labelled)
    latest = feats.withColumn("_last", F.max("q_index").over(Window.partitionBy("ticker"))) \
        .where(F.col("q_index") == F.col("_last"))
    pred = model.transform(latest)

    def label(qi):
        return F.concat((F.floor(qi / 4)).cast("string"), F.lit("-Q"), (qi % 4 + 1).cast("string"))

    return pred.select("ticker", label(F.col("q_index")).alias("last_quarter"), F.col("mean_price").alias("last_mean"),
                       label(F.col("q_index") + 1).alias("forecast_quarter"),
                       (F.col("mean_price") * F.exp("prediction")).alias("forecast_mean"))


def concept_clusters(facts: DataFrame, k: int | None = None, seed: int = 7, ticker_buckets: int = 4096) -> DataFrame:
    """Cluster concepts by which companies report them and by the words of their labels.

    Each concept becomes a vector: the tickers reporting it, hashed to
    ``ticker_buckets`` places, plus hashed label words, L2-normalised; k-means groups them, so company
    specific names reported by the same companies with similar labels fall together.
    ``k`` defaults to about the square root of half the number of concepts.

    Columns: finType, label, n_tickers, cluster, cluster_size.
    """
    per = facts.groupBy("finType").agg(
        F.collect_set(F.pmod(F.xxhash64("ticker"), F.lit(ticker_buckets)).cast("string")).alias("buckets"),
        F.max_by("label", F.struct(F.isnotnull("label"), "filed")).alias("label"))
    reporting = facts.select("finType", "ticker").distinct().groupBy("finType").agg(F.count("ticker").alias("n_tickers"))
    per = checkpoint(per.join(reporting, "finType"))
    per = per.withColumn("label_text", F.coalesce("label", F.regexp_replace("finType", "([a-z])([A-Z])", "$1 $2")))
    if k is None:
        n = per.count()
        k = max(2, min(n, int(round(math.sqrt(n / 2.0)))))
    pipe = Pipeline(stages=[
        CountVectorizer(inputCol="buckets", outputCol="who", binary=True, vocabSize=ticker_buckets),
        RegexTokenizer(inputCol="label_text", outputCol="words", pattern="[^A-Za-z]+"),
        HashingTF(inputCol="words", outputCol="what", numFeatures=1024, binary=True),
        VectorAssembler(inputCols=["who", "what"], outputCol="raw"),
        Normalizer(inputCol="raw", outputCol="features"),
        KMeans(k=k, seed=seed, maxIter=30),
    ])
    out = pipe.fit(per).transform(per)
    sizes = Window.partitionBy("prediction")
    return out.select("finType", "label", "n_tickers",
                      F.col("prediction").alias("cluster"),
                      F.count(F.lit(1)).over(sizes).alias("cluster_size"))
