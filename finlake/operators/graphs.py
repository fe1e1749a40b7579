"""Grouping tickers into companies by connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finlake.lake import checkpoint


def _edges(directory: DataFrame, filings: DataFrame) -> DataFrame:
    """Bipartite ticker -- link edges: a link is a company id or an accession number.

    Linking every ticker to a shared *link node*, instead of to each other ticker that
    shares it, keeps the edge count linear in the data: a filing agent's id shared by
    thousands of tickers gives thousands of edges, not millions of pairs.
    """
    by_cik = directory.select("ticker", F.concat(F.lit("c:"), F.col("cik_str").cast("string")).alias("link")) \
        .where(F.col("link").isNotNull())
    by_filing = filings.select("ticker", F.concat(F.lit("a:"), F.col("accessionNumber")).alias("link")) \
        .where(F.col("link").isNotNull())
    return by_cik.unionByName(by_filing).where(F.col("ticker").isNotNull()).distinct()


def company_groups(directory: DataFrame, filings: DataFrame) -> DataFrame:
    """Connected components of tickers linked by a shared company id or a shared filing.

    Min-label propagation over the bipartite ticker--link graph: each round a link takes
    the smallest label of its tickers and each ticker the smallest label of its links.
    Rounds repeat until no label changes (a fixed point).  Labels only decrease, so this
    ends, after about as many rounds as the longest shortest path inside a group.  Each
    round's labels are checkpointed so the plan does not grow with the number of rounds.
    ``group_id`` is the smallest ticker of the group by code point.

    Columns: ticker, group_id, group_size.
    """
    edges = _edges(directory, filings)
    shared = edges.groupBy("link").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("link")
    edges = checkpoint(edges.join(shared, "link", "left_semi"))  # a link of one ticker joins nothing
    nodes = directory.select("ticker").unionByName(filings.select("ticker")).where(
        F.col("ticker").isNotNull()).distinct()
    labels = checkpoint(nodes.select("ticker", F.col("ticker").alias("label")))
    while True:
        link_label = edges.join(labels, "ticker").groupBy("link").agg(F.min("label").alias("ll"))
        best = edges.join(link_label, "link").groupBy("ticker").agg(F.min("ll").alias("nl"))
        new = labels.join(best, "ticker", "left").select(
            "ticker", F.least("label", F.coalesce("nl", "label")).alias("label"), (F.col("nl") < F.col("label"))
            .alias("_changed"))
        new = checkpoint(new)
        changed = new.where(F.col("_changed")).limit(1).count()
        labels = new.select("ticker", "label")
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select("ticker", F.col("label").alias("group_id"), "group_size")
