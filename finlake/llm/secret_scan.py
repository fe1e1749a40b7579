"""Find secrets with regular expressions, using a trigram index to skip documents.

For each rule, :func:`trigram_query` derives which trigrams a text must hold for the rule's
expression to match: an AND of clauses, each an OR of trigram sets.  An inverted index lists,
for every such trigram, the documents with it; intersecting the lists gives each rule's
candidates, and only these are searched for the rule.  A rule without mandatory trigrams
(such as a run of hexadecimal digits) is searched in every document.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.lake import checkpoint


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern`` whose group ``group`` has at least ``min_chars`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1


BASE_RULES = (
    SecretRule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_chars=18),
    SecretRule("hex", r"[0-9a-f]{16,}"),  # a run this long starts where the whole run of digits starts
)
#: Published formats of keys and tokens.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
    SecretRule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("cloud_api", r"AIza[0-9A-Za-z_-]{35}"),
)
RULES = BASE_RULES + FORMAT_RULES
MOST_STRINGS = 64
Clause = frozenset[frozenset[str]]


def _strings(node: tuple) -> set[str] | None:
    """All strings (in lower case) that a node of a parsed expression matches, if they are few."""
    kind, value = str(node[0]), node[1]
    if kind == "LITERAL":
        return {chr(value).lower()}
    if kind == "IN" and all(str(k) == "LITERAL" for k, _ in value) and len(value) <= 8:
        return {chr(c).lower() for _, c in value}
    if kind == "SUBPATTERN":
        return _joined([_strings(n) for n in value[-1]])
    if kind == "BRANCH":
        each = [_joined([_strings(n) for n in way]) for way in value[1]]
        return None if None in each else set().union(*each)
    if kind == "MAX_REPEAT" and value[1] <= 4:
        one = _joined([_strings(n) for n in value[2]])
        times = [_joined([one] * n) for n in range(value[0], value[1] + 1)]
        return None if None in times else set().union(*times)
    return None


def _joined(parts: list[set[str] | None]) -> set[str] | None:
    out = {""}
    for part in parts:
        if part is None or len(out) * len(part) > MOST_STRINGS:
            return None
        out = {a + b for a, b in product(out, part)}
    return out


def trigram_query(pattern: str) -> frozenset[Clause]:
    """Clauses that all hold for a text in lower case if ``pattern`` matches it in any case.

    A clause holds if the text has all trigrams of one of its sets.  No clause: no trigram is
    mandatory.
    """
    clauses, run = set(), {""}

    def close(strings: set[str]) -> None:
        sets = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings}
        if all(sets):
            clauses.add(frozenset(s for s in sets if not any(other < s for other in sets)))

    for node in re._parser.parse(pattern):
        part = _strings(node)
        longer = _joined([run, part])
        if longer is None:
            close(run)
        run = longer or part or {""}
    close(run)
    return frozenset(clauses)


def trigram_postings(docs: DataFrame, trigrams: list[str], *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Inverted index: a row ``(trigram, id)`` for each of ``trigrams`` and document that holds it."""
    wanted = F.array(*[F.lit(t) for t in trigrams])
    held = F.transform(F.array(F.lower(text_col)), lambda text: F.filter(wanted, lambda t: F.contains(text, t)))
    return docs.where(F.col(id_col).isNotNull()).select(F.explode(F.flatten(held)).alias("trigram"), F.col(id_col).alias("id"))


def candidates(postings: DataFrame, queries: dict[str, frozenset[Clause]]) -> DataFrame:
    """``(id, kinds)``: the rules whose trigram query a document fulfils, if any."""
    held = postings.groupBy("id").agg(F.collect_set("trigram").alias("held"))

    def fulfils(query: frozenset[Clause]) -> Column:
        out = F.lit(True)
        for clause in query:
            one = F.lit(False)
            for trigrams in clause:
                one |= F.size(F.array_intersect("held", F.array(*map(F.lit, sorted(trigrams))))) == len(trigrams)
            out &= one
        return out

    kinds = F.array_compact(F.array(*[F.when(fulfils(q), F.lit(kind)) for kind, q in queries.items()]))
    return held.select("id", kinds.alias("kinds")).where(F.size("kinds") > 0)


def _spans(text: Column, rule: SecretRule, place: int) -> Column:
    """Leftmost matches of a rule that do not overlap, as ``(start, rule, end)`` in code points."""
    pieces = F.zip_with(F.split(text, rule.pattern), F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)),
                        lambda between, found: F.struct(between.alias("gap"), found.alias("found")))
    none = F.array().cast("array<struct<start:int,end:int,size:int>>")
    walked = F.aggregate(
        F.filter(pieces, lambda p: p.found.isNotNull()), F.struct(F.lit(0).alias("at"), none.alias("spans")),
        lambda a, p: F.struct(
            (a.at + F.char_length(p.gap) + F.char_length(p.found)).alias("at"),
            F.array_append(a.spans, F.struct(
                (a.at + F.char_length(p.gap)).alias("start"),
                (a.at + F.char_length(p.gap) + F.char_length(p.found)).alias("end"),
                F.char_length(F.regexp_extract(p.found, rule.pattern, rule.group)).alias("size"))).alias("spans")),
        lambda a: a.spans)
    long_enough = F.filter(walked, lambda s: s["size"] >= rule.min_chars)
    return F.transform(long_enough, lambda s: F.struct(s.start.alias("start"), F.lit(place).alias("rule"), s.end.alias("end")))


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: spans ``(start, rule, end)`` by start, then by place of the rule.

    ``rule`` is the rule's place in ``rules``; starts and ends count code points, ends are
    exclusive.  Rules do not hide each other's matches.  A null or empty text has no spans.
    Rows with a null id are searched for every rule; rows that share an id, each in its own
    text.  A column named ``secrets`` is replaced.
    """
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    trigrams = sorted({t for q in queries.values() for clause in q for s in clause for t in s})
    columns = [c for c in docs.columns if c != "secrets"]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), F.col(id_col).alias("key"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("body"))
    if queries:
        # Stored first, so the planner knows the size of this side before it plans the join.
        found = checkpoint(candidates(trigram_postings(docs, trigrams, id_col=id_col, text_col=text_col), queries))
        rows = rows.join(found, rows.key == found.id, "left").drop("id")
    none = F.array().cast("array<struct<start:int,rule:int,end:int>>")
    spans = []
    for place, rule in enumerate(rules):
        own = F.col("body").rlike(rule.pattern)
        if rule.kind in queries:
            own = (F.col("key").isNull() | F.coalesce(F.array_contains("kinds", rule.kind), F.lit(False))) & own
        spans.append(F.when(own, _spans(F.col("body"), rule, place)).otherwise(none))
    return rows.select(*[F.col(f"row.`{c}`") for c in columns], F.sort_array(F.concat(*spans)).alias("secrets"))


def mask_secrets(found: DataFrame, *, text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """Replace the spans in ``secrets`` by ``mask``; spans that overlap get one mask."""
    text = F.col(text_col)
    walked = F.aggregate(
        "secrets", F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out")),
        lambda a, s: F.struct(
            F.greatest(a.at, s.end).alias("at"),
            F.when((s.start < a.at) & (a.at > 0), a.out).otherwise(
                F.array_append(a.out, F.concat(F.substring(text, a.at + 1, s.start - a.at), F.lit(mask)))).alias("out")),
        lambda a: F.concat(F.array_join(a.out, ""), F.substring(text, a.at + 1, F.char_length(text))))
    return found.withColumn(text_col, F.when(F.size("secrets") > 0, walked).otherwise(text))


def _count(place: int) -> Column:
    return F.size(F.filter("secrets", lambda s: s.rule == place)).cast("long")


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(r.kind) for r in RULES])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.rule), s.start, s.end)), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the base kinds, a digest of their spans, and all spans."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s.rule < len(BASE_RULES))
    counts = [_count(place).alias(f"n_{r.kind}") for place, r in enumerate(BASE_RULES)]
    return found.select("doc_id", "secrets").select(
        "doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))
