"""Counts that describe the form of a text: words, symbols, repeated lines and passages.

All are built-in column expressions over the whole text, so they run inside
the JVM and need no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsvital.llm.common import SPACE_RUN, SPACES, let

SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals")


def _covered(positions: Column) -> Column:
    """Words covered by windows that start at the given ascending positions."""
    return F.aggregate(
        positions,
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
        lambda seen, p: F.struct(
            (seen["words"] + p + WINDOW - F.greatest(seen["end"], p)).alias("words"), (p + WINDOW).alias("end")
        ),
        lambda seen: seen["words"],
    )


def _repeated_positions(windows: Column) -> Column:
    """Ascending positions of the windows whose hash occurs more than once."""
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(rows: Column) -> Column:
        def same(j: Column, k: Column) -> Column:
            return F.coalesce(F.get(rows, k)["h"] == F.get(rows, j)["h"], F.lit(False))

        twins = F.transform(rows, lambda r, j: F.when(same(j, j - 1) | same(j, j + 1), r["i"]))
        return F.array_sort(F.filter(twins, lambda i: i.isNotNull()))

    return let(placed, repeated)


def _repeated_lines(text: Column) -> Column:
    filled = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    return let(filled, lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, beside its counts (all long).

    * ``n_words``: runs of anything but white space; ``word_chars``: characters in them
    * ``n_symbols``: characters of ``#*$%&|<>``; ``n_capitals``: capital letters
    * ``n_dup_lines``: lines holding a word that equal an earlier line
    * ``n_repeat_words``: words inside 8-word windows that occur at least twice in the
      text, the first occurrence included (windows are compared by 64-bit hashes)

    NULL and empty text have zeros everywhere.  Keeping the row in one struct
    leaves input columns of any name untouched.
    """
    source = docs.select(F.struct("*").alias("row"))
    body = F.coalesce(F.col(f"row.`{text}`"), F.lit(""))
    trimmed = F.btrim(body, F.lit(SPACES))
    split = source.select(
        "row",
        (F.length(body) - F.regexp_count(body, F.lit(r"[\x20\x09-\x0D]"))).cast("long").alias("word_chars"),
        F.regexp_count(body, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.regexp_count(body, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        _repeated_lines(body).cast("long").alias("n_dup_lines"),
        F.transform(F.split(trimmed, SPACE_RUN), lambda w: F.xxhash64(w)).alias("words"),
    )
    # Each step below reads an array twice, which keeps Spark from computing it
    # again inside the next expression.
    n_words = F.when(F.col("word_chars") == 0, F.lit(0)).otherwise(F.size("words")).cast("long")
    starts = F.sequence(F.lit(1), F.size("words") - (WINDOW - 1))
    windows = F.when(
        F.size("words") > WINDOW, F.transform(starts, lambda i: F.xxhash64(F.slice("words", i, WINDOW)))
    ).otherwise(F.array().cast("array<bigint>"))
    counts = [c for c in COUNTS if c not in ("n_words", "n_repeat_words")]
    hashed = split.select("row", *counts, n_words.alias("n_words"), windows.alias("windows"))
    repeats = F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        let(F.col("windows"), lambda w: _covered(_repeated_positions(w))),
    ).otherwise(F.lit(0))
    return hashed.select("row", "n_words", *counts, repeats.cast("long").alias("n_repeat_words"))
