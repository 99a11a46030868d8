"""Messages and statements grouped by what they have in common once their values are left out."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsvital.config import RunConfig
from opsvital.functions.expressions import WHITE_SPACE

FAILURE_REASONS_SQL = r"""
WITH failures AS (
  SELECT 'job' AS source, run_id::VARCHAR AS id, job_id::VARCHAR AS affected, error_message AS message, start_time FROM job_log
  UNION ALL
  SELECT 'query', query_id, lower(trim(user_email, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), error_message, start_time
  FROM query_log
)
SELECT source, regexp_replace(
         regexp_extract(message, '^[ \t\n\x0B\f\r]*([^\r\n]*[^ \t\n\x0B\f\r])', 1), '[0-9]+', '#', 'g') AS reason,
       count(DISTINCT id) AS failures, count(DISTINCT affected) AS affected,
       min(start_time) AS first_seen, max(start_time) AS last_seen
FROM failures WHERE regexp_matches(message, '[^ \t\n\x0B\f\r]') GROUP BY ALL
"""

# A comment, or a text in quotes in which '' is a quote.  What isn't closed runs to the end.  The parts
# never give characters back, so very long texts need no deeper calls.
_COMMENT_OR_LITERAL = r"(')[^']*+(?:''[^']*+)*+(?:'|\z)|--[^\n]*+(\n|\z)|(/\*)[\s\S]*?(?:\*/|\z)"
_LITERAL_OR_NUMBER = r"'|(?<![A-Za-z0-9_.])[0-9][A-Za-z0-9_.]*+"
_SPACE = r"[ \t\n\x0B\f\r]"


def query_shape(text: Column) -> Column:
    """SQL text without its values, comments, case and spacing: literals and lists of them become one ``?``.

    The first step leaves of each literal its opening quote, of each line comment
    its line end and of each other comment its opening, none of which can occur
    elsewhere any more.  So the next steps can tell them apart.
    """
    marked = F.regexp_replace(text, _COMMENT_OR_LITERAL, "$1$2$3")
    shape = F.regexp_replace(F.replace(marked, F.lit("/*"), F.lit(" ")), _LITERAL_OR_NUMBER, "?")
    shape = F.regexp_replace(shape, rf"\?(?:{_SPACE}*+,{_SPACE}*+\?)++", "?")
    shape = F.translate(shape, string.ascii_uppercase, string.ascii_lowercase)
    return F.btrim(F.regexp_replace(shape, f"{_SPACE}++", " "), F.lit(" "))


def query_shape_cost(statements: DataFrame, cfg: RunConfig) -> DataFrame:
    """Per statement shape: statements, their summed duration and slow ones."""
    return statements.groupBy(query_shape(F.col("query_text")).alias("query_shape")).agg(
        F.count(F.lit(1)).alias("statements"),
        F.sum("duration_ms").alias("total_duration_ms"),
        F.count_if(F.col("duration_ms") > cfg.slow_ms).alias("slow_statements"),
    )


def failure_reason(message: Column) -> Column:
    """The first line of a message that says anything, with ``#`` for its numbers; NULL if none does."""
    said = F.btrim(message, F.lit(WHITE_SPACE))
    line = F.btrim(F.regexp_extract(said, r"^[^\r\n]*+", 0), F.lit(WHITE_SPACE))
    return F.nullif(F.regexp_replace(line, "[0-9]++", "#"), F.lit(""))


def failure_reasons(job_log: DataFrame, query_log: DataFrame) -> DataFrame:
    """Recurring reasons of failed runs and statements: how many failed, whom it affected, first and last time."""
    user = F.lower(F.btrim("user_email", F.lit(WHITE_SPACE)))

    def failed(log: DataFrame, source: str, failure: str, affected: Column) -> DataFrame:
        return log.select(
            F.lit(source).alias("source"),
            failure_reason(F.col("error_message")).alias("reason"),
            F.col(failure).cast("string").alias("failure"),
            affected.alias("affected"),
            "start_time",
        )

    both = failed(job_log, "job", "run_id", F.col("job_id").cast("string")).unionByName(
        failed(query_log, "query", "query_id", user)
    )
    return both.where(F.col("reason").isNotNull()).groupBy("source", "reason").agg(
        F.count_distinct("failure").alias("failures"),
        F.count_distinct("affected").alias("affected"),
        F.min("start_time").alias("first_seen"),
        F.max("start_time").alias("last_seen"),
    )
