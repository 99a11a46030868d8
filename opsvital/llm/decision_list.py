"""Quality rules learned as a decision list.

Sequential covering on labelled documents: a rule is a conjunction of
thresholds on text statistics.  It grows on one part of the labelled rows, one
threshold at a time, until hardly any good document meets it, and is then
pruned on the other part.  Rules that hold up there enter the list, the
documents they cover leave the training rows, and the next rule is grown.  The
finished list is an ordered Spark ``CASE WHEN`` expression that anyone can read.

Every count is a Spark aggregation over all labelled rows; the driver only
sees one row for each statistic, threshold and class.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsvital.llm.common import settle, table
from opsvital.llm.statistics import COUNTS, measured

# SQL expressions over the counts of a text; NULL counts as zero.
FEATURES = {
    "words": "n_words",
    "word_length": "try_divide(word_chars, n_words)",
    "symbol_share": "try_divide(n_symbols, word_chars)",
    "capital_share": "try_divide(n_capitals, word_chars)",
    "repeated_share": "try_divide(n_repeat_words, n_words)",
    "repeated_lines": "n_dup_lines",
}
STEPS = 24


def feature(name: str) -> Column:
    return F.coalesce(F.expr(FEATURES[name]).cast("double"), F.lit(0.0))


@dataclass(frozen=True)
class Threshold:
    """``feature >= value`` (``above``) or ``feature < value``."""

    feature: str
    above: bool
    value: float

    def column(self) -> Column:
        x = feature(self.feature)
        return x >= self.value if self.above else x < self.value

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.above else '<'} {self.value:.4g}"


Rule = tuple[Threshold, ...]


def meets(rule: Rule) -> Column:
    found = F.lit(True)
    for threshold in rule:
        found = found & threshold.column()
    return found


def _counts(rows: DataFrame) -> dict[tuple[str, float], list[int]]:
    """Good and bad rows for each statistic and step it has reached."""
    reached = rows.select("bad", F.explode("steps").alias("step")).groupBy("step", "bad").count()
    found: dict[tuple[str, float], list[int]] = defaultdict(lambda: [0, 0])
    for r in reached.collect():
        found[r["step"]["feature"], r["step"]["value"]][int(r["bad"])] += r["count"]
    return found


def _best(rows: DataFrame, barred: Collection[tuple[str, bool]] = ()) -> tuple[Threshold | None, int, int]:
    """The threshold that leaves the most bad rows for the fewest good ones, with what it leaves.

    ``barred`` holds features and directions that are not considered.
    """
    by_feature: dict[str, list[tuple[float, int, int]]] = defaultdict(list)
    for (feature, value), (good, bad) in _counts(rows).items():
        by_feature[feature].append((value, good, bad))
    choices = []
    for feature, steps in by_feature.items():
        steps.sort(reverse=True)
        goods, bads = sum(s[1] for s in steps), sum(s[2] for s in steps)
        good = bad = 0
        for value, g, b in steps[:-1]:
            good, bad = good + g, bad + b
            choices.append((good, bad, Threshold(feature, True, value)))
            choices.append((goods - good, bads - bad, Threshold(feature, False, value)))
    # Laplace precision, weighed by the bad rows covered, favours wide and clean rules.
    allowed = [(g, b, t) for g, b, t in choices if b and (t.feature, t.above) not in barred]
    scored = [(((b + 1) / (g + b + 2)) ** 4 * b**0.5, str(t), t, g, b) for g, b, t in allowed]
    if not scored:
        return None, 0, 0
    _, _, threshold, good, bad = max(scored, key=lambda s: s[:2])
    return threshold, good, bad


def _step(value: Column, cuts: list[float]) -> Column:
    """The highest of ``cuts`` that ``value`` reaches, minus infinity if it reaches none."""
    reached = F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= value)
    return F.coalesce(F.array_max(reached), F.lit(float("-inf")))


def learn_rules(
    labelled: DataFrame, max_rules: int = 8, max_thresholds: int = 3, purity: float = 0.97, least: int = 3
) -> list[Rule]:
    """Ordered rules for bad documents from rows with the counts of :func:`measured` and a boolean ``bad``.

    ``purity`` is the share of bad rows among those a rule covers, demanded on
    rows it was not grown on; ``least`` is how many bad rows it must cover in
    all, one of them there.  Rows with NULL ``bad`` are ignored; without bad rows there are no rules.
    """
    names = list(FEATURES)
    values = labelled.where(F.col("bad").isNotNull()).select(
        *COUNTS, "bad", *[feature(n).alias(f"x_{n}") for n in names]
    )
    shares = [i / STEPS for i in range(1, STEPS)]
    edges = values.groupBy("bad").agg(*[F.percentile_approx(f"x_{n}", shares).alias(n) for n in names]).collect()
    cuts = {n: sorted({v for r in edges for v in (r[n] or [])}) for n in names}
    steps = [F.struct(F.lit(n).alias("feature"), _step(F.col(f"x_{n}"), cuts[n]).alias("value")) for n in names if cuts[n]]
    if not steps:
        return []
    rows = settle(
        values.select(
            *COUNTS, "bad", F.array(*steps).alias("steps"), (F.xxhash64(*COUNTS) % 3 == 0).alias("held_out")
        )
    )
    rules: list[Rule] = []
    # How rules began that failed on the held-out rows since the last one that didn't.
    barred: set[tuple[str, bool]] = set()
    while len(rules) < max_rules:
        growing, rule = rows.where(~F.col("held_out")), ()
        while len(rule) < max_thresholds:
            threshold, good, bad = _best(growing, () if rule else barred)
            if threshold is None or threshold in rule:
                break
            rule, growing = (*rule, threshold), growing.where(threshold.column())
            if good <= (1 - purity) * bad / 2:
                break
        if not rule:
            break
        pruned = _pruned(rule, rows, purity, least)
        if pruned:
            rules.append(pruned)
            rows, barred = rows.where(~meets(pruned)), set()
        else:
            barred.add((rule[0].feature, rule[0].above))
    return rules


def _pruned(rule: Rule, rows: DataFrame, purity: float, least: int) -> Rule:
    """The shortest beginning of ``rule`` that is pure enough on held-out rows; empty if none is."""
    if not rule:
        return ()
    begins = [rule[: k + 1] for k in range(len(rule))]
    bad, held_out = F.col("bad"), F.col("held_out")
    sums = rows.agg(
        *[F.count_if(meets(b) & bad).alias(f"bad_{k}") for k, b in enumerate(begins)],
        *[F.count_if(meets(b) & bad & held_out).alias(f"held_bad_{k}") for k, b in enumerate(begins)],
        *[F.count_if(meets(b) & held_out).alias(f"held_{k}") for k, b in enumerate(begins)],
    ).first()
    for k, begin in enumerate(begins):
        if sums[f"bad_{k}"] >= least and sums[f"held_bad_{k}"] >= max(1, purity * sums[f"held_{k}"]):
            return begin
    return ()


def first_rule(rules: list[Rule]) -> Column:
    """Text of the first rule a document meets, NULL if it meets none: the decision list itself."""
    found = F.lit(None).cast("string")
    for rule in reversed(rules):
        found = F.when(meets(rule), F.lit(" and ".join(map(str, rule)))).otherwise(found)
    return found


def base_failed() -> Column:
    """Fixed floor under the learned rules: under 20 words, or over 30% of the words in repeated passages."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def learn_from_labels(stats: DataFrame, labels: DataFrame, **settings) -> list[Rule]:
    """Rules from counts by ``doc_id`` and a table of labels (``quality`` 0 marks bad documents)."""
    known = labels.where(F.col("quality").isNotNull()).select("doc_id", (F.col("quality") == 0).alias("bad"))
    return learn_rules(stats.join(known, "doc_id"), **settings)


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts and whether it is kept, with the rule that rejects it.

    Documents with NULL or empty text have no words and are rejected.
    """
    counted = measured(table(spark, folder, "documents").select("doc_id", "text"))
    stats = settle(counted.select("row.doc_id", *COUNTS))
    rules = learn_from_labels(stats, table(spark, folder, "labels"))
    rule = first_rule(rules)
    return stats.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed().alias("base_failed"),
        (~base_failed() & rule.isNull()).alias("kept"),
        "n_capitals",
        rule.alias("rule"),
    )


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the fixed floor and the learned rules, all columns unchanged.

    Texts are measured once.  The verdict depends on the text alone, so it finds
    its rows by the text's digest, whatever ids they have.
    """
    counted = measured(docs.select("doc_id", "text"))
    stats = settle(counted.select("row.doc_id", F.md5("row.text").alias("digest"), *COUNTS))
    rules = learn_from_labels(stats, labels)
    good = settle(stats.where(~base_failed() & first_rule(rules).isNull()).select("digest").distinct())
    rows = docs.select(F.struct("*").alias("row"))
    return rows.join(good, F.md5("row.text") == F.col("digest"), "left_semi").select("row.*")
