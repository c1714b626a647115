"""Search for credentials with an inverted index of character trigrams.

Each rule's regular expression gives a Boolean query over trigrams that every match must
contain.  The index lists, for each of these trigrams, the documents that hold it; postings
are intersected within an alternative and united over alternatives, and the rule's expression
runs on the remaining documents only.  A rule without mandatory trigrams runs on all texts.
"""

from __future__ import annotations

import re._constants as ops
import re._parser as regex_parser
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattgrid.llm.tables import materialize, read_documents, text_or_empty


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters."""

    kind: str
    pattern: str
    group: int
    least: int


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)


def _literals(nodes, limit: int = 64) -> tuple[set[str], list[set[str]]]:
    """Walk a parsed expression: the strings its last part can match, and the earlier requirements.

    Every match holds one string of each requirement.  Without requirements, the strings are
    all that the expression can match.
    """
    now, needs = {""}, []
    for op, value in nodes:
        inner: set[str] | None = None
        if op is ops.LITERAL:
            inner = {chr(value).lower()}
        elif op is ops.SUBPATTERN:
            found, more = _literals(value[3], limit)
            inner = None if more else found
            needs += [*more, found] if more else []
        elif op is ops.BRANCH:
            parts = [_literals(branch, limit) for branch in value[1]]
            inner = None if any(more for _, more in parts) else set().union(*(found for found, _ in parts))
        elif op is ops.MAX_REPEAT and value[:2] == (0, 1):
            found, more = _literals(value[2], limit)
            inner = None if more else found | {""}
        if inner is None or len(now) * len(inner) > limit:
            needs.append(now)
            now = {""}
        else:
            now = {a + b for a in now for b in inner}
    return now, needs


def trigram_query(pattern: str) -> list[set[str]] | None:
    """Alternatives, each a set of lower-case trigrams that must all occur; None if there are none."""
    last, needs = _literals(regex_parser.parse(pattern))
    usable = [need for need in [*needs, last] if min(map(len, need)) >= 3]
    if not usable:
        return None
    best = max(usable, key=lambda need: min(map(len, need)))
    return [{s[i : i + 3] for i in range(len(s) - 2)} for s in sorted(best)]


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings (trigram, row_key): the rows whose lower-cased text holds each trigram."""
    held = [F.when(F.contains(F.col("low"), F.lit(t)), F.lit(t)) for t in trigrams]
    rows = docs.select(_row_key(), F.lower("text").alias("low"))
    return rows.select("row_key", F.explode(F.array_compact(F.array(*held))).alias("trigram"))


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text").alias("row_key")


def _matches(texts: DataFrame, rule: Rule, kind: int) -> DataFrame:
    """row_key, kind and, for every match, the lengths of the text before it, itself and its value."""
    pattern, text = F.lit(rule.pattern), F.col("text")
    between = F.split(text, rule.pattern, -1).alias("before")
    whole, value = F.regexp_extract_all(text, pattern, F.lit(0)).alias("whole"), F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value")
    lengths = F.transform(F.arrays_zip(between, whole, value), lambda m: F.struct(*[F.char_length(m[c]).alias(c) for c in ("before", "whole", "value")]))
    return texts.filter(F.regexp_like(text, pattern)).select("row_key", F.lit(kind).alias("kind"), lengths.alias("matches"))


def _spans(matches: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """row_key and its spans: a match starts where the lengths of all that stands before it add up to.

    The sums run over one row for each match, so that a text's cost grows with its matches.
    """
    one = matches.dropDuplicates(["row_key", "kind"]).select("row_key", "kind", F.posexplode("matches").alias("place", "match"))
    upto = Window.partitionBy("row_key", "kind").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    least = F.element_at(F.array(*[F.lit(rule.least) for rule in rules]), F.col("kind") + 1)
    ends = one.filter("match.whole is not null").withColumn("end", F.sum(F.col("match.before") + F.col("match.whole")).over(upto).cast("int"))
    span = F.struct((F.col("end") - F.col("match.whole")).alias("start"), "kind", "end")
    return ends.filter(F.col("match.value") >= least).groupBy("row_key").agg(F.array_sort(F.collect_list(span)).alias("spans"))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """doc_id and ``spans`` of every row: an array of (start, kind, end) sorted by start.

    ``kind`` is the rule's place in ``rules``.  Null texts are empty; texts of any length are
    read whole.  Rows that repeat a doc_id are searched one by one.
    """
    docs = docs.select("doc_id", text_or_empty().alias("text"))
    texts = docs.select(_row_key(), "text")
    queries = {i: trigram_query(rule.pattern) for i, rule in enumerate(rules)}
    found = [_matches(texts, rules[i], i) for i, q in queries.items() if q is None]
    indexed = {i: q for i, q in queries.items() if q is not None}
    if indexed:
        trigrams = sorted(set().union(*(alternative for q in indexed.values() for alternative in q)))
        holds = lambda alternative: F.forall(F.array(*map(F.lit, sorted(alternative))), lambda t: F.array_contains("held", t))
        by_row = trigram_index(docs, trigrams).groupBy("row_key").agg(F.collect_set("trigram").alias("held"))
        answers = {i: F.lit(False) for i in indexed}
        for i, q in indexed.items():
            for alternative in q:
                answers[i] = answers[i] | holds(alternative)
        hits = F.array_compact(F.array(*[F.when(answer, F.lit(i)) for i, answer in answers.items()]))
        candidates = materialize(by_row.select("row_key", hits.alias("rules")).filter("size(rules) > 0"))
        found += [_matches(texts.join(candidates.filter(F.array_contains("rules", i)), "row_key"), rules[i], i) for i in indexed]
    spans = materialize(_spans(reduce(DataFrame.unionByName, found), rules))
    nothing = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    return docs.select("doc_id", _row_key()).join(spans, "row_key", "left").select("doc_id", F.coalesce("spans", nothing).alias("spans"))


def _count(kind: int) -> Column:
    """How many spans are of this kind.  A second lambda parameter would be the span's place in the array."""
    return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds credentials, so that they can be cut out before training."""
    kinds = F.array(*[F.lit(rule.kind) for rule in RULES])
    found = find_secrets(read_documents(spark, data_dir))
    listed = F.transform("spans", lambda s: F.concat_ws(":", F.element_at(kinds, s["kind"] + 1), s["start"], s["end"]))
    out = found.withColumn("text", F.concat_ws(",", listed))
    number = [_count(k).alias(f"n_{rule.kind}") for k, rule in enumerate(RULES)]
    return out.select("doc_id", *number, F.sha2("text", 256).alias("base_sha256"), F.col("text").alias("spans"))
