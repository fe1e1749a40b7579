"""Near-duplicate embeddings: compare all vectors in tiles, most telling dimensions first.

Vectors are scaled to length one and turned to their principal axes.  Vectors with a cosine of
``min_cosine`` lie within a known distance, so sorting them by the first axis and cutting that
order into tiles leaves only tiles near each other to compare.  A pair of tiles first sums the
products over the leading axes and adds the largest value the others can bring (the product of
the two remaining lengths); only rows and columns where this bound reaches the threshold get
their full cosine, in double precision.

A pair of tiles reports, for each vector with a link, how many links it has there and one
vector that it is connected to; so dense groups cost a row a vector, not a row a link.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.lake import checkpoint
from finlake.llm.components import components

LEADING = 16
AXES_SAMPLE = 4096


def unit_vectors(column: pa.Array, n_dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the usable vectors in ``column``, and these scaled to length one."""
    lengths = np.array([len(v) if v is not None else -1 for v in column.to_pylist()]) if column.null_count else np.diff(column.offsets)
    places = np.flatnonzero(lengths == n_dims)
    values = column.take(pa.array(places)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, n_dims)
    largest = np.abs(values).max(axis=1, initial=0)
    good = np.isfinite(largest) & (largest > 0)
    values = values[good] / largest[good, None]
    return places[good], values / np.linalg.norm(values, axis=1, keepdims=True)


def compare(x: np.ndarray, y: np.ndarray, min_cosine: float, same: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places in ``x`` and in ``y`` with any link, and the links between them as a matrix.

    ``same``: both are one tile, whose vectors do not link with themselves.
    """

    def bounded(v: np.ndarray) -> np.ndarray:
        rest = np.linalg.norm(v[:, LEADING:], axis=1, keepdims=True)
        return np.hstack([v[:, :LEADING], rest]).astype(np.float32)

    possible = bounded(x) @ bounded(y).T >= min_cosine - 1e-4
    if same:
        np.fill_diagonal(possible, False)
    rows, columns = np.flatnonzero(possible.any(axis=1)), np.flatnonzero(possible.any(axis=0))
    links = x[rows] @ y[columns].T >= min_cosine
    if same:
        links &= rows[:, None] != columns
    used, met = links.any(axis=1), links.any(axis=0)
    return rows[used], columns[met], links[used][:, met]


def connected(links: np.ndarray, x_ids: np.ndarray, y_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the rows and the columns of ``links``, the smallest id that links lead to."""
    x, y = x_ids.copy(), y_ids.copy()
    far = np.iinfo(np.int64).max
    while len(x):
        before = x
        y = np.minimum(y, np.where(links, x[:, None], far).min(axis=0))
        x = np.minimum(x, np.where(links, y, far).min(axis=1))
        if (x == before).all():
            break
    return x, y


def _links(valid: DataFrame, n_rows: int, n_dims: int, min_cosine: float, tile_rows: int) -> DataFrame:
    """``(row, n, to)``: links that vectors of length ``n_dims`` have in each pair of tiles, and a row they lead to."""
    # The axes only decide what is compared first, so a sample of fixed size will do.
    sample = valid.orderBy(F.xxhash64("row")).limit(AXES_SAMPLE).select("v").toArrow()
    _, some = unit_vectors(sample.column(0).combine_chunks(), n_dims)
    axes = np.linalg.eigh(some.T @ some)[1][:, ::-1].copy()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, units = unit_vectors(batch.column(1), n_dims)
            turned = units @ axes
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at)), pa.array(turned[:, 0]),
                                              pa.array([v.tobytes() for v in turned], pa.binary())], names=["row", "lead", "v"])

    placed = checkpoint(valid.select("row", "v").mapInArrow(place, "row long, lead double, v binary"))
    n_tiles = -(-n_rows // tile_rows)
    cuts = np.array(placed.approxQuantile("lead", [k / n_tiles for k in range(1, n_tiles)], 0.1 / n_tiles) if n_tiles > 1 else [])
    # Tile k has leads from cuts[k - 1] to cuts[k]; equal leads spread over all tiles that may hold them.
    edges = np.concatenate([[-np.inf], cuts, [np.inf]])
    reach = np.sqrt(2 - 2 * min_cosine) + 1e-9
    last = np.searchsorted(edges[:-1], edges[1:] + reach, side="right") - 1

    def tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lead, row = batch.column(1).to_numpy(), batch.column(0).to_numpy()
            low, high = np.searchsorted(cuts, lead, "left"), np.searchsorted(cuts, lead, "right")
            yield pa.RecordBatch.from_arrays([pa.array((low + row % (high - low + 1)).astype(np.int32)), *batch.columns[::2]], names=["tile", "row", "v"])

    def bundle(table: pa.Table) -> pa.Table:
        return pa.table({"tile": table.column("tile")[:1], "ids": pa.array([table.column("row").to_numpy().tobytes()], pa.binary()),
                         "data": pa.array([b"".join(table.column("v").to_pylist())], pa.binary())})

    tiles = checkpoint(placed.mapInArrow(tile, "tile int, row long, v binary").groupBy("tile").applyInArrow(bundle, "tile int, ids binary, data binary"))

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                one, other, ids, data, more_ids, more_data = (batch.column(c)[k].as_py() for c in range(6))
                x_ids, y_ids = np.frombuffer(ids, np.int64), np.frombuffer(more_ids, np.int64)
                at, by, found = compare(np.frombuffer(data).reshape(-1, n_dims), np.frombuffer(more_data).reshape(-1, n_dims), min_cosine, one == other)
                x, y = connected(found, x_ids[at], y_ids[by])
                out = [(x_ids[at], found.sum(axis=1), x)] + ([(y_ids[by], found.sum(axis=0), y)] if one != other else [])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*out, strict=True)], names=["row", "n", "to"])

    upto = F.get(F.array(*[F.lit(int(k)) for k in last]), F.col("tile"))
    pairs = tiles.select("tile", F.explode(F.sequence(F.col("tile"), upto)).alias("other"), "ids", "data")
    others = tiles.select(F.col("tile").alias("other"), F.col("ids").alias("more_ids"), F.col("data").alias("more_data"))
    return checkpoint(pairs.join(others, "other").select("tile", "other", "ids", "data", "more_ids", "more_data").mapInArrow(links, "row long, n long, to long"))


def near_vectors(vectors: DataFrame, *, min_cosine: float = 0.9, tile_rows: int = 4096, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors``.

    ``n_links`` counts the other rows with a cosine of ``min_cosine`` or more, ``component_id``
    is the smallest id that links lead to, and ``kept`` marks the rows that have it.  Vectors
    that are null, zero, or hold null or non-finite numbers link with nothing, and others only
    with vectors of their own length.  Each length is compared by jobs of its own, so a table
    should have few of them, such as one for each model.  Repeated rows and rows with a null id
    are vectors of their own.
    """
    rows = checkpoint(vectors.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"),
                                     F.col(vector_col).cast("array<double>").alias("v")))
    valid = rows.where(F.col("v").isNotNull() & ~F.exists("v", lambda x: x.isNull()) & (F.size("v") > 0))
    lengths = valid.groupBy(F.size("v").alias("n")).count().where("count > 1").orderBy("n").collect()
    found = reduce(DataFrame.union, [_links(valid.where(F.size("v") == n_dims), n_rows, n_dims, min_cosine, tile_rows)
                                     for n_dims, n_rows in lengths or [(1, 0)]])
    groups = components(found.select(F.col("row").alias("a"), F.col("to").alias("b"))).withColumnRenamed("id", "row")
    counts = found.groupBy("row").agg(F.sum("n").alias("n_links"))
    told = rows.select("row", "id").join(counts, "row", "left").join(groups, "row", "left")
    least = told.where("component is not null").groupBy("component").agg(F.min("id").alias("least"))
    told = told.join(least, "component", "left").select(
        F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("least", "id").alias("component_id"))
    return told.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all stored embeddings with a cosine of 0.9 or more."""
    return near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
