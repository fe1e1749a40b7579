"""Near-duplicate documents: an exact Jaccard join on word shingles, through parity sketches.

Two documents link when the Jaccard similarity of their sets of five-word shingles is at least
``MIN_SHARE``.  Then the sets differ in at most two sevenths of the larger one's size.

1. **Sketch.**  Shingle hashes are dealt into parts, and a part's parity is the XOR of its
   hashes.  A shingle in only one of two sets changes one part, so the number of parts that
   differ is a lower bound of the difference of the sets.
2. **Pigeonhole join.**  Sets of about the same size (a *band*) use the same parts, about two
   shingles each: more filled parts than a linked pair can differ in, so linked sets have equal
   parts.  Small sets use one part for each shingle.  Sets near the end of a band also join the
   next one.  A set that shares fewer parts than its size demands has no partner, and leaves.
3. **Verify.**  The sets that stay are compared with one hub for each group with an equal part,
   and beyond it only across components (see ``_links``).  So large groups of near copies cost
   one comparison a member, and no link that joins two components is lost.  Two more sketches
   of each set, a short and a long one, rule out most pairs that merely share a common passage;
   for the other pairs the shingles themselves are compared.

Documents with equal sets are one set throughout.  Parity exchanges carry packed numpy blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.lake import BROADCAST_IDS, checkpoint
from finlake.llm.batches import in_turn, slices
from finlake.llm.components import components

SHINGLE_WORDS = 5
#: Links need 100 * common >= 75 * union.
MIN_SHARE = 75
SMALL_SET = 32
PER_PART = 2.2
#: Packed numbers that a task holds at once, and about as many bytes a group of them has.  Both bound a Python worker's memory.
BLOCK_PARITIES = 500_000
GROUP_BYTES = 8 << 20
#: Bytes of a packed number.  The leading bits decide its group, so these tell the numbers of one group apart.
#: A rare false match only adds a pair to compare.
NUMBER_BYTES = 5
#: Bits of a set's two sketches, in longs.  The short one decides most pairs; the long one is for sets that fill it.
SKETCH_LONGS = 8
LONG_SKETCH_LONGS = 64
#: Linked sets ``o`` and ``p`` have three sevenths of both sizes in common and differ in at most one seventh.
#: They have at most the smaller number of shared shingles in common, and differ at least where their sketches do.
NEAR = ("7 * least(o.common, p.common) >= 3 * (o.n + p.n) and 7 * ("
        + " + ".join(f"bit_count(o.sketch[{i}] ^ p.sketch[{i}])" for i in range(SKETCH_LONGS)) + ") <= o.n + p.n and "
        "7 * aggregate(zip_with(o.long_sketch, p.long_sketch, (x, y) -> bit_count(x ^ y)), 0, (x, y) -> x + y) <= o.n + p.n")


_RANDOM = np.random.default_rng(20_240_501)
_BYTE = _RANDOM.integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    Words are runs without ASCII white space, with A-Z in lower case.  A text of one to four
    words has one shingle, its whole sequence; a null or blank text has none.
    """
    raw = [(t or "").encode("utf-8", "surrogatepass").translate(_LOWER) for t in texts]
    data = np.frombuffer(b"\n".join([b"", *raw, b""]), np.uint8)
    blank = _BLANK[data]
    starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    ends = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
    # A word's hash is the sum of its bytes' numbers times powers of a base, from its first byte on.
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * _powers(_BASE, len(data)), dtype=np.uint64)])
    words = mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(data))[starts] + (ends - starts).astype(np.uint64))
    last = np.cumsum([len(r) + 1 for r in raw])
    bounds = np.searchsorted(starts, np.concatenate([[0], last]))
    rolled = np.zeros(max(0, len(words) - SHINGLE_WORDS + 1), np.uint64)
    for k in range(SHINGLE_WORDS):
        rolled = rolled * _BASE + words[k:k + len(rolled)]
    rolled = mix(rolled)
    out = []
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        if b - a >= SHINGLE_WORDS:
            own = np.sort(rolled[a:b - SHINGLE_WORDS + 1])
            out.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        else:
            short = np.full(min(1, b - a), b - a, np.uint64)
            for w in words[a:b]:
                short = short * _BASE + w
            out.append(mix(short ^ np.uint64(1)))
    return out


def set_key(shingles: np.ndarray) -> int | None:
    """One number for equal sets (null for an empty one)."""
    if not len(shingles):
        return None
    both = np.array([np.bitwise_xor.reduce(mix(shingles + _BASE)), shingles.sum(dtype=np.uint64), len(shingles)], np.uint64)
    return int(mix(both * _powers(_BASE, 3)).sum(dtype=np.uint64).view(np.int64))


def bands(size: int) -> list[int]:
    """The size band of a set, and the next one if a partner may lie there."""
    band, end = 0, SMALL_SET
    while size >= end:
        band, end = band + 1, end * 4
    return [band, band + 1] if size * 100 >= end * MIN_SHARE else [band]


def parities(shingles: np.ndarray, band: int) -> np.ndarray:
    """The filled parts of a set in a band, each with its place and parity in one number.

    The last four bits hold the band.
    """
    if band:
        n_parts = np.uint64(SMALL_SET * 4**band / PER_PART)
        part = (shingles >> np.uint64(32)) * n_parts >> np.uint64(32)  # ascending, as shingles are
        first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        shingles = mix(np.bitwise_xor.reduceat(mix(shingles), first) + part[first] * _BASE)
    return shingles & ~np.uint64(15) | np.uint64(band)


def _sets(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in in_turn(batches):
        for some in slices(batch, column):
            yield some, shingle_sets(some.column(column).to_pylist())


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's set: size, key, and how many equal parts a partner must have in each band."""
    for some, sets in _sets(batches, 1):
        need = [[(b, max(1, len(parities(s, b)) - len(s) // 3)) for b in bands(len(s))] if len(s) else [] for s in sets]
        yield pa.RecordBatch.from_arrays(
            [some.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array([set_key(s) for s in sets], pa.int64()),
             pa.array([[{"band": b, "least": n} for b, n in x] for x in need], pa.list_(pa.struct([("band", pa.int32()), ("least", pa.int32())])))],
            names=["id", "n_shingles", "key", "need"])


def _pack(numbers: np.ndarray) -> bytes:
    """The last ``NUMBER_BYTES`` of each number."""
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :NUMBER_BYTES].tobytes()


def _unpack(packed: bytes, group: int) -> np.ndarray:
    """Packed numbers, each led by its group."""
    out = np.zeros((len(packed) // NUMBER_BYTES, 8), np.uint8)
    out[:, :NUMBER_BYTES] = np.frombuffer(packed, np.uint8).reshape(-1, NUMBER_BYTES)
    return out.view("<u8").ravel() | np.uint64(group) << np.uint64(8 * NUMBER_BYTES)


def _blocks(n_groups: int, entries):
    """A task that deals the numbers of many sets into packed blocks, by their leading bits."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(held: list[tuple[int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
            keys = np.array([k for k, _ in held], np.int64)
            numbers = np.concatenate([x for _, x in held])
            owner = np.repeat(np.arange(len(held), dtype=np.uint32), [len(x) for _, x in held])
            group = ((numbers >> np.uint64(32)) * np.uint64(n_groups) >> np.uint64(32)).astype(np.int32)
            order = np.argsort(group, kind="stable")
            cuts = np.searchsorted(group[order], np.arange(n_groups + 1))
            for g in range(n_groups):
                own = order[cuts[g]:cuts[g + 1]]
                if len(own):
                    used, place = np.unique(owner[own], return_inverse=True)
                    yield pa.RecordBatch.from_pylist([{"grp": g, "numbers": _pack(numbers[own]), "place": place.astype(np.uint16).tobytes(),
                                                       "keys": keys[used].tobytes()}], schema=schema)

        schema = pa.schema([("grp", pa.int32()), ("numbers", pa.binary()), ("place", pa.binary()), ("keys", pa.binary())])
        held, n, sent = [], 0, set()
        for key, numbers in entries(batches):
            if key in sent:  # a copy has nothing to add; this keeps a text in many documents from filling its groups
                continue
            sent.add(key)
            held.append((key, numbers))
            n += len(numbers)
            if n >= BLOCK_PARITIES or len(held) == 65_536:
                yield from packed(held)
                held, n = [], 0
        if held:
            yield from packed(held)

    return task


def _shared(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Of one group of blocks, the numbers that several sets have, with each of those sets."""
    rows = [table.column(c).to_pylist() for c in ("numbers", "place", "keys")]
    group = table.column("grp")[0].as_py()
    numbers = np.concatenate([_unpack(x, group) for x in rows[0]])
    keys = np.concatenate([np.frombuffer(k, np.int64)[np.frombuffer(p, np.uint16)] for p, k in zip(*rows[1:], strict=True)])
    order = np.argsort(numbers, kind="stable")
    numbers = numbers[order]
    again = numbers[1:] == numbers[:-1]
    near = np.concatenate([[False], again]) | np.concatenate([again, [False]])
    numbers, keys = numbers[near], keys[order[near]]
    order = np.lexsort((keys, numbers))
    numbers, keys = numbers[order], keys[order]
    fresh = np.ones(len(numbers), bool)  # copies of a set count once
    fresh[1:] = (numbers[1:] != numbers[:-1]) | (keys[1:] != keys[:-1])
    numbers, keys = numbers[fresh], keys[fresh]
    again = numbers[1:] == numbers[:-1]
    near = np.concatenate([[False], again]) | np.concatenate([again, [False]]) if len(numbers) else np.zeros(0, bool)
    return numbers[near], keys[near]


def _n_groups(n_numbers: int) -> int:
    """Groups of about ``GROUP_BYTES`` for so many packed numbers of ten bytes."""
    return max(8, n_numbers * 10 // GROUP_BYTES + 1)


BLOCK_SCHEMA = "grp int, numbers binary, place binary, keys binary"


def _equal_parts(rows: DataFrame, n_shingles: int) -> DataFrame:
    """``(key, parity, band)``: filled parts that at least two different sets have."""

    def entries(batches):
        for _, sets in _sets(batches, 1):
            for s in sets:
                if len(s):
                    yield set_key(s), np.concatenate([parities(s, b) for b in bands(len(s))])

    def shared(table: pa.Table) -> pa.Table:
        numbers, keys = _shared(table)
        return pa.table({"key": keys, "parity": numbers.view(np.int64), "band": (numbers & np.uint64(15)).astype(np.int32)})

    blocks = rows.mapInArrow(_blocks(_n_groups(n_shingles * 2 // 3), entries), BLOCK_SCHEMA)
    return blocks.groupBy("grp").applyInArrow(shared, "key long, parity long, band int")


def _common_shingles(sets: DataFrame, n_shingles: int) -> DataFrame:
    """``(key, common)``: how many shingles of each set any other set has too."""

    def entries(batches):
        for batch in in_turn(batches):
            for key, shingles in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                yield key, np.frombuffer(shingles, np.uint64)

    def shared(table: pa.Table) -> pa.Table:
        keys, n = np.unique(_shared(table)[1], return_counts=True)
        return pa.table({"key": keys, "n": n})

    blocks = sets.select("key", "shingles").mapInArrow(_blocks(_n_groups(n_shingles), entries), BLOCK_SCHEMA)
    return blocks.groupBy("grp").applyInArrow(shared, "key long, n long").groupBy("key").agg(F.sum("n").alias("common"))


def sketch(shingles: np.ndarray, longs: int = SKETCH_LONGS) -> np.ndarray:
    """A fixed number of bits; each is the parity of how many shingles fall on it."""
    counts = np.bincount((shingles & np.uint64(64 * longs - 1)).astype(np.int64), minlength=64 * longs)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _linked(pairs: DataFrame, shingles: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` of sets that link, by their shingles."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_turn(batches):
            link = []
            for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                both = np.sort(np.concatenate([np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)]))
                met = int((both[1:] == both[:-1]).sum())
                link.append(100 * met >= MIN_SHARE * (len(both) - met))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2]], names=["a", "b"]).filter(pa.array(link, pa.bool_()))

    one = shingles.select(F.col("key").alias("a"), F.col("shingles").alias("x"))
    other = shingles.select(F.col("key").alias("b"), F.col("shingles").alias("y"))
    found = pairs.join(one, "a").join(other, "b").select("a", "b", "x", "y")
    return checkpoint(found.mapInArrow(task, "a long, b long"))


def _placed(members: DataFrame, links: DataFrame) -> DataFrame:
    """``members`` with the component of each key."""
    found = components(links).withColumnRenamed("id", "key")
    return members.join(found, "key", "left").withColumn("component", F.coalesce("component", "key"))


def _links(parts: DataFrame, sets: DataFrame, shingles: DataFrame) -> DataFrame:
    """Links ``(a, b)`` between keys that connect all sets which any chain of links connects.

    ``parts``: equal parts; ``sets``: ``key, n, common`` and sketches.  Each group of sets with an
    equal part has a hub, the one with the fewest shingles of its own.  First every set is
    compared with the best of its hubs, then with the other hubs outside its component, and last
    the sets outside their hub's component with the other sets of that hub.  A pair gets as far
    as its shingles only if ``NEAR`` holds.
    """
    sized = checkpoint(parts.select("key", "parity").join(sets.select("key", "n", "common"), "key"))
    hub = F.struct(F.expr("n - common").alias("own"), "n", "key")
    hubs = sized.groupBy("parity").agg(F.min(hub).alias("hub"), F.count("*").alias("size")).where("size > 1").drop("size")
    members = checkpoint(sized.join(hubs, "parity").select("key", "hub").distinct())

    def compared(pairs: DataFrame) -> DataFrame:
        one = pairs.join(sets.alias("o"), F.col("a") == F.col("o.key"))
        return _linked(one.join(sets.alias("p"), (F.col("b") == F.col("p.key")) & F.expr(NEAR)).select("a", "b"), shingles)

    def placed(links: DataFrame) -> DataFrame:
        """Each set and hub with both their components."""
        groups = checkpoint(_placed(sets.select("key"), links))
        at_hub = groups.select(F.col("key").alias("h"), F.col("component").alias("at"))
        return members.select("key", F.col("hub.key").alias("h")).where("key <> h").join(groups, "key").join(at_hub, "h")

    best = members.groupBy(F.col("key").alias("a")).agg(F.min("hub").alias("hub")).select("a", F.col("hub.key").alias("b"))
    links = compared(best.where("a <> b"))
    links = links.union(compared(placed(links).where("component <> at").select(F.col("key").alias("a"), F.col("h").alias("b"))))

    meet = checkpoint(placed(links))
    outside = meet.where("component <> at")
    others = meet.join(outside.select("h").distinct(), "h", "left_semi")
    pairs = outside.join(sets, "key").alias("o").join(others.join(sets, "key").alias("p"), "h").where("o.component <> p.component").where(NEAR)
    pairs = pairs.select(F.least("o.key", "p.key").alias("a"), F.greatest("o.key", "p.key").alias("b")).distinct()
    return links.union(_linked(pairs, shingles))


def near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id that links lead to, the document's own included.
    Texts without words link with nothing.  A row with a null id belongs to the component of the
    documents with an equal set, and has a null one if there are none.  Rows that share an id
    are separate rows.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    described = checkpoint(rows.mapInArrow(_describe, "id long, n_shingles long, key long, need array<struct<band:int,least:int>>"))
    keyed = described.where("key is not null")
    total = described.agg(F.sum("n_shingles")).first()[0] or 0
    parts = checkpoint(_equal_parts(rows, total))
    shared = parts.groupBy("key", "band").agg(F.count("*").alias("n_equal"))
    needs = keyed.groupBy("key").agg(F.min("id").alias("id"), F.first("n_shingles").alias("n"), F.first("need").alias("need"))
    likely = needs.select("key", "id", "n", F.inline("need")).join(shared, ["key", "band"]).where("n_equal >= least")
    likely = checkpoint(likely.select("key", "id", "n").distinct())

    n_likely, n_numbers = likely.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    wanted = likely.select("id").distinct()
    texts = rows.join(F.broadcast(wanted) if n_likely <= BROADCAST_IDS else wanted, "id", "left_semi")

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in _sets(batches, 1):
            sets = [s for s in sets if len(s)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([set_key(s) for s in sets], pa.int64()), pa.array([sketch(s) for s in sets], pa.list_(pa.int64())),
                 pa.array([sketch(s, LONG_SKETCH_LONGS) for s in sets], pa.list_(pa.int64())),
                 pa.array([s.tobytes() for s in sets], pa.binary())], names=["key", "sketch", "long_sketch", "shingles"])

    stored = texts.mapInArrow(shingles, "key long, sketch array<long>, long_sketch array<long>, shingles binary")
    stored = checkpoint(stored.join(likely.select("key", "n"), "key").dropDuplicates(["key"]))
    common = _common_shingles(stored, n_numbers)
    sets = checkpoint(stored.drop("shingles").join(common, "key").where(f"100 * common >= {MIN_SHARE} * n"))
    links = _links(parts, sets, stored.select("key", "shingles"))

    ids = needs.select("key", "id")
    named = links.join(ids.select(F.col("key").alias("a"), F.col("id").alias("ia")), "a").join(
        ids.select(F.col("key").alias("b"), F.col("id").alias("ib")), "b").select(F.col("ia").alias("a"), F.col("ib").alias("b"))
    groups = ids.join(components(named), "id", "left").select("key", F.coalesce("component", "id").alias("component"))
    return described.join(groups, "key", "left").select(
        F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component", "id").alias("component_id"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
