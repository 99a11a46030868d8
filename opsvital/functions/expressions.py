"""Scalar column expressions.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation; nothing calls back into Python per row.
Calendar helpers work on epoch seconds, which makes them independent of the
session time zone: a "day" or an "hour" is always the UTC one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest epoch-millisecond magnitude accepted as a timestamp (the range of
# nanosecond timestamps); listings sometimes carry microseconds by mistake.
EPOCH_MS_LIMIT = 9_223_372_036_854

# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"

MS_PER_MINUTE = 60_000
MS_PER_HOUR = 3_600_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag(condition: Column) -> Column:
    """Summable 0/1 indicator; a NULL condition counts as 0."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def epoch_ms_to_timestamp(c: Column | str) -> Column:
    """Epoch milliseconds to a timestamp; NULL for NULL, 0 (unset) or out of range."""
    c = _col(c)
    return F.when((c != 0) & c.between(-EPOCH_MS_LIMIT, EPOCH_MS_LIMIT), F.timestamp_millis(c))


def ms_between(end: Column | str, start: Column | str) -> Column:
    """Raw ``end - start`` in ms; NULL when either is NULL or 0, negative results kept."""
    return F.try_subtract(F.nullif(_col(end), F.lit(0)), F.nullif(_col(start), F.lit(0)))


def timestamp_ms_diff(end: Column | str, start: Column | str) -> Column:
    """Whole milliseconds from ``start`` to ``end`` (two timestamps)."""
    return F.unix_millis(_col(end)) - F.unix_millis(_col(start))


def ms_to(c: Column | str, unit_ms: int) -> Column:
    """Milliseconds to a fractional count of ``unit_ms`` (minutes, hours) as a double."""
    return _col(c).cast("double") / F.lit(float(unit_ms))


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Double ratio; NULL when either side is NULL or the denominator is 0."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def utc_date(c: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / F.lit(86_400)).cast("int"))


def utc_hour(c: Column | str) -> Column:
    """Timestamp truncated to the start of its UTC hour, whatever the session zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(c)) / F.lit(3_600)) * F.lit(3_600))


def utc_hour_of_day(c: Column | str) -> Column:
    """Hour of the UTC day (0-23) of a timestamp, whatever the session zone."""
    return F.pmod(F.floor(F.unix_seconds(_col(c)) / F.lit(3_600)), F.lit(24)).cast("int")


STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_is_valid(c: Column | str) -> Column:
    """True when the text is exactly one JSON document; NULL text is not valid.

    Spark's parsers stop after the first document.  Inside an array and inside
    an object the text has to end where its document ends: whatever closes one
    of the two early breaks the other.
    """
    c = _col(c)
    listed = F.from_json(F.concat(F.lit("["), c, F.lit("]")), "array<string>", STRICT_JSON)
    held = F.from_json(F.concat(F.lit('{"a":'), c, F.lit("}")), "a string", STRICT_JSON)["a"]
    is_null = F.btrim(c, F.lit(" \t\r\n")) == "null"
    return F.coalesce((F.size(listed) == 1) & (held.isNotNull() | is_null), F.lit(False))


def json_key(c: Column | str, key: str) -> Column:
    """Top-level ``key`` of JSON text as text (case-sensitive).

    NULL when the text is not valid by :func:`json_is_valid`, the key is
    missing, or its value is JSON null; a non-string value comes back as its
    JSON text, and of a repeated key the first value counts.
    """
    return F.when(json_is_valid(c), F.get_json_object(_col(c), f"$.{key}"))
