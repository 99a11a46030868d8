"""Secret scans through an inverted index of trigrams.

Every rule is a regular expression.  From its syntax follow the strings that
any match must hold, and from those a Boolean query of trigrams, such as
``(tok AND oke AND ken) OR (sec AND ecr AND cre AND ret)``.  The index lists, for
each trigram that some rule asks for, the documents that hold it.  Intersecting
these postings gives the candidates of a rule, and only they are searched with
the expression itself.  Rules without a mandatory trigram search every text.

Texts and trigrams are compared in lower case.  Everything runs as built-in
expressions, joins and aggregations.
"""

from __future__ import annotations

import re._constants as syntax
import re._parser as regex
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsvital.llm.common import table


@dataclass(frozen=True)
class SecretRule:
    """``pattern`` finds secrets of a kind; a match counts if its group has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


# Base kinds first: they have counts of their own, and fix the order of spans that start together.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", least=16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# Formats of well-known credentials.
MORE_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_app", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
)
RULES = BASE_RULES + MORE_RULES

# A character class of up to this many single characters is followed up one by one.
SMALL_CLASS = 8


def _strings(parsed) -> list[list[str]]:
    """Alternatives of the fixed strings, in order, that any match of a parsed expression holds."""
    found = [[""]]

    def followed_by(options: list[list[str]]) -> None:
        found[:] = [[*a[:-1], a[-1] + b[0], *b[1:]] for a in found for b in options]

    for kind, value in parsed:
        if kind is syntax.LITERAL:
            followed_by([[chr(value).lower()]])
        elif kind is syntax.IN and len(value) <= SMALL_CLASS and all(k is syntax.LITERAL for k, _ in value):
            followed_by([[chr(c).lower()] for _, c in value])
        elif kind is syntax.SUBPATTERN:
            followed_by(_strings(value[3]))
        elif kind is syntax.BRANCH:
            followed_by([option for branch in value[1] for option in _strings(branch)])
        elif kind is syntax.MAX_REPEAT and value[:2] == (0, 1):
            followed_by([[""], *_strings(value[2])])
        elif kind is syntax.MAX_REPEAT and value[0] >= 1:
            followed_by([["", *option, ""] for option in _strings(value[2])])
        else:
            followed_by([["", ""]])
    return found


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of trigrams; any match of ``pattern`` holds at least one of the sets in full.

    Empty if some match may hold no trigram that is known beforehand.
    """
    options = {
        frozenset(text[i : i + 3] for text in option for i in range(len(text) - 2))
        for option in _strings(regex.parse(pattern))
    }
    if frozenset() in options:
        return []
    # A set that contains another one adds nothing to the query.
    return sorted((o for o in options if not any(other < o for other in options)), key=sorted)


def postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index: a row ``trigram``, ``doc_id`` for each text and each of ``trigrams`` in it."""
    lowered = docs.select("doc_id", F.lower("text").alias("lowered"))
    held = F.array(*[F.when(F.contains("lowered", F.lit(t)), F.lit(t)) for t in trigrams])
    return lowered.select("doc_id", F.explode(F.array_compact(held)).alias("trigram")).select("trigram", "doc_id")


def candidates(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """``doc_id`` and the ``kinds`` of the rules whose trigram query its postings satisfy.

    Postings of one trigram are intersected with those of the others by counting,
    for each document, how many of a set's trigrams it holds.
    """
    sets = [(rule.kind, option) for rule in rules for option in trigram_query(rule.pattern)]
    trigrams = sorted({t for _, option in sets for t in option})
    asked_by = F.create_map(
        *[x for t in trigrams for x in (F.lit(t), F.array(*[F.lit(n) for n, (_, o) in enumerate(sets) if t in o]))]
    )
    needed = F.array(*[F.lit(len(option)) for _, option in sets])
    kinds = F.array(*[F.lit(kind) for kind, _ in sets])
    held = postings(docs, trigrams)
    counted = (
        held.select("doc_id", "trigram", F.explode(asked_by[F.col("trigram")]).alias("option"))
        .groupBy("doc_id", "option")
        .count()
    )
    full = counted.where(F.col("count") >= F.get(needed, F.col("option")))
    return full.groupBy("doc_id").agg(F.collect_set(F.get(kinds, F.col("option"))).alias("kinds"))


def _spans(text: Column, rule: SecretRule, rank: int) -> Column:
    """Leftmost non-overlapping matches of a rule as structs of ``start``, ``rank``, ``kind`` and ``end``.

    Splitting a text by an expression gives what lies between its matches, so the
    lengths of these pieces and of the matches add up to the positions.
    """
    pattern = F.lit(rule.pattern)
    pieces = F.arrays_zip(
        F.regexp_extract_all(text, pattern, 0).alias("match"),
        F.regexp_extract_all(text, pattern, rule.group).alias("value"),
        F.split(text, rule.pattern, -1).alias("before"),
    )
    empty = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")

    def add(seen: Column, piece: Column) -> Column:
        start = seen["end"] + F.length(piece["before"])
        end = start + F.coalesce(F.length(piece["match"]), F.lit(0))
        span = F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), end.alias("end")
        )
        counts = F.length(piece["value"]) >= rule.least
        return F.struct(
            end.alias("end"), F.when(counts, F.concat(seen["spans"], F.array(span))).otherwise(seen["spans"]).alias("spans")
        )

    found = F.aggregate(pieces, F.struct(F.lit(0).alias("end"), empty.alias("spans")), add, lambda seen: seen["spans"])
    return F.when(F.rlike(text, pattern), found).otherwise(empty)


def secret_spans(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """``doc_id`` and ``spans`` for each row of ``docs``: all secrets by start, then in the order of ``rules``.

    Positions are code points, ends exclusive.  NULL text counts as empty and has no spans.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = candidates(texts, rules).withColumnRenamed("doc_id", "candidate")
    joined = texts.join(found, F.col("doc_id").eqNullSafe(F.col("candidate")), "left")
    by_rule = []
    for rank, rule in enumerate(rules):
        spans = _spans(F.col("text"), rule, rank)
        if trigram_query(rule.pattern):
            spans = F.when(F.array_contains("kinds", rule.kind), spans)
        by_rule.append(F.coalesce(spans, F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")))
    return joined.select("doc_id", F.array_sort(F.concat(*by_rule)).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its secrets by kind, a digest of the base kinds and the list of all spans."""
    found = secret_spans(table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["rank"] < len(BASE_RULES))
    return found.select(
        "doc_id",
        *[
            F.size(F.filter("spans", lambda s: s["rank"] == rank)).cast("long").alias(f"n_{rule.kind}")
            for rank, rule in enumerate(BASE_RULES)
        ],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
