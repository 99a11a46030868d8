"""Document quality by a hierarchical empirical Bayes classifier.

A logistic regression on text statistics gives each document a probability of
being good.  Documents of one site, and of one section of a site, tend to be
alike, so the probabilities are summed for each site and section.  A site's
rate is shrunk towards the rate of all documents, a section's towards its
site's, the more so the fewer documents it has; how much is estimated from how
far the sites and sections differ.  The section's rate then shifts the odds of
its documents.

A site is a web host or any other source; a section is a path below it.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsvital.llm.common import settle, table
from opsvital.llm.statistics import COUNTS, measured

# SQL expressions over the counts of a text; NULL counts as zero.
FEATURES = {
    "length": "log1p(n_words)",
    "word_length": "least(try_divide(word_chars, n_words), 40)",
    "symbols": "try_divide(n_symbols, word_chars)",
    "capitals": "try_divide(n_capitals, word_chars)",
    "repeats": "try_divide(n_repeat_words, n_words)",
    "repeated_lines": "log1p(n_dup_lines)",
    "few_words": "int(n_words < 5)",
}
# Labelled documents that the regression is fitted on, at most.
FITTED_ON = 200_000
# Documents are kept from this probability of being good.
KEPT_FROM = 0.3
EDGE = 1e-6


def _odds(p: Column) -> Column:
    bounded = F.greatest(F.least(p, F.lit(1 - EDGE)), F.lit(EDGE))
    return F.log(bounded / (1 - bounded))


def _chance(odds: Column) -> Column:
    return 1 / (1 + F.exp(-odds))


def document_evidence(stats: DataFrame, labels: DataFrame) -> Column:
    """Log odds that a document with the counts of :func:`measured` is good, fitted on labelled documents.

    Zero, no evidence, where the labels do not hold both classes.
    """
    known = labels.where(F.col("quality").isNotNull()).select("doc_id", F.col("quality").cast("double").alias("label"))
    features = {n: F.coalesce(F.expr(c).cast("double"), F.lit(0.0)) for n, c in FEATURES.items()}
    rows = stats.join(known, "doc_id").select("doc_id", "label", *[c.alias(f"x_{n}") for n, c in features.items()])
    rows = settle(rows.orderBy(F.xxhash64("doc_id")).limit(FITTED_ON))
    if rows.select("label").distinct().count() < 2:
        return F.lit(0.0)
    assembled = VectorAssembler(inputCols=[f"x_{n}" for n in features], outputCol="features").transform(rows)
    model = LogisticRegression(regParam=1e-3, maxIter=40).fit(assembled)
    found = F.lit(float(model.intercept))
    for weight, value in zip(model.coefficients.toArray(), features.values()):
        found = found + F.lit(float(weight)) * value
    return found


def _shrunk(groups: DataFrame, prior: Column) -> Column:
    """Posterior rate of each group (``n``, ``good``) around its ``prior``.

    The weight of the prior, in documents, follows from the spread of the rates
    beyond what chance explains; without such spread the prior counts for all.
    """
    rate, noise = F.col("good") / F.col("n"), prior * (1 - prior) / F.col("n")
    spread = groups.where(F.col("n") > 1).agg(
        F.avg(prior * (1 - prior)).alias("within"), F.avg((rate - prior) ** 2 - noise).alias("between")
    )
    found = spread.first()
    weight = 1e9
    if found["between"] is not None and found["between"] > 0:
        weight = max(1.0, found["within"] / found["between"] - 1)
    return (F.lit(weight) * prior + F.col("good")) / (weight + F.col("n"))


def judged(docs: DataFrame, evidence: Column) -> DataFrame:
    """Probabilities for rows of ``doc_id``, ``site``, ``section`` and counts.

    NULL sites and sections are groups like any other.
    """
    scored = settle(docs.select("doc_id", "site", "section", evidence.alias("odds")))
    sections = scored.groupBy("site", "section").agg(F.count(F.lit(1)).alias("n"), F.sum(_chance(F.col("odds"))).alias("good"))
    sections = settle(sections)
    sites = sections.groupBy("site").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    overall = sites.agg(F.sum("good") / F.sum("n")).first()[0] or 0.5
    rated = settle(sites.select(F.col("site").alias("of"), _shrunk(sites, F.lit(overall)).alias("site_rate")))
    within = sections.join(rated, F.col("site").eqNullSafe(F.col("of"))).drop("of")
    rates = settle(
        within.select(
            F.col("site").alias("of"),
            F.col("section").alias("part"),
            "site_rate",
            _shrunk(within, F.col("site_rate")).alias("section_rate"),
        )
    )
    joined = scored.join(rates, F.col("site").eqNullSafe(F.col("of")) & F.col("section").eqNullSafe(F.col("part")))
    quality = _chance(F.col("odds") + _odds(F.col("section_rate")) - _odds(F.lit(overall)))
    return joined.select(
        "doc_id",
        "site",
        "section",
        _chance(F.col("odds")).alias("text_quality"),
        "site_rate",
        "section_rate",
        quality.alias("quality"),
        (quality >= KEPT_FROM).alias("kept"),
    )


def judged_sites(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document; its source is the site, and the source's part in one language the section."""
    counted = measured(table(spark, folder, "documents").select("doc_id", "text", "source", "lang"))
    stats = settle(
        counted.select("row.doc_id", F.col("row.source").alias("site"), F.col("row.lang").alias("section"), *COUNTS)
    )
    return judged(stats, document_evidence(stats, table(spark, folder, "labels")))
