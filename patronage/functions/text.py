"""Column expressions for messy text: missing-value spellings, unit-suffixed
measures and comma-separated id lists.  All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain non-negative integer and a plain non-negative decimal number.
PLAIN_INTEGER = r"^[0-9]+$"
PLAIN_DECIMAL = r"^[0-9]+(\.[0-9]+)?$"
# White space removed around text: space, tab, line feed, carriage return,
# form feed and vertical tab (the characters of the regular expression \s).
WHITESPACE = " \t\n\r\f\u000b"
# 'yyyy-MM-dd HH:mm:ss' and nothing else.
DATETIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def is_null_word(c: Column | str) -> Column:
    """True when the text is 'null' in any letter case after stripping."""
    return F.lower(strip(c)) == F.lit("null")


def is_blank(c: Column | str) -> Column:
    """True when the text is empty after stripping."""
    return strip(c) == F.lit("")


def is_missing_text(c: Column | str) -> Column:
    """True for the spellings of "no value": blank or the word null (NULL gives NULL)."""
    return F.lower(strip(c)).isin("", "null")


def replace_sentinels(
    c: Column | str, value: Column | str | None = "", include_null: bool = False
) -> Column:
    """Map blank text and the word 'null' to ``value``; a real NULL becomes ``value``
    too when ``include_null`` is set, and stays NULL otherwise."""
    c = _col(c)
    target = value if isinstance(value, Column) else F.lit(value)
    cond = is_missing_text(c)
    if include_null:
        cond = c.isNull() | cond
    return F.when(cond, target).otherwise(c)


def parse_measure(
    c: Column | str,
    unit: str,
    number_pattern: str = PLAIN_DECIMAL,
    dtype: str = "decimal(10,2)",
    missing_value: int | None = 0,
) -> Column:
    """Unit-suffixed text to a number of type ``dtype``.

    The word null gives ``missing_value``; otherwise the text is stripped, one
    trailing ``unit`` (a regular expression, matched in any letter case) is
    removed, the rest is stripped again and cast when it matches
    ``number_pattern``; anything else, NULL included, is NULL.
    """
    c = _col(c)
    # The shortest prefix followed by optional white space and one optional unit.
    number = F.regexp_extract(strip(c), rf"^(.*?)\s*(?i:{unit})?$", 1)
    parsed = F.when(number.rlike(number_pattern), number.try_cast(dtype))
    return F.when(is_null_word(c), F.lit(missing_value).cast(dtype)).otherwise(parsed)


def parse_distance_km(c: Column | str) -> Column:
    """Distance text such as '12km', '7.5 km', '9', '4 KM' to ``decimal(10,2)``;
    the word null gives 0, unreadable text NULL."""
    return parse_measure(c, "km", PLAIN_DECIMAL, "decimal(10,2)", 0)


def parse_duration_minutes(c: Column | str) -> Column:
    """Duration text such as '30 minutes', '20mins', '25', '40MINS' to ``bigint``.

    The word null gives 0; text containing 'min' (any case) keeps what precedes its
    first 'm'; a plain non-negative integer is cast; anything else is NULL.
    """
    c = _col(c)
    text = strip(c)
    # The text before the first 'm' or 'M', without the white space ending it.
    number = F.when(
        F.lower(text).contains("min"), F.regexp_extract(text, r"^([^mM]*?)\s*[mM]", 1)
    ).otherwise(text)
    parsed = F.when(number.rlike(PLAIN_INTEGER), number.try_cast("bigint"))
    return F.when(is_null_word(c), F.lit(0).cast("bigint")).otherwise(parsed)


def parse_datetime_text(c: Column | str) -> Column:
    """Text exactly 'yyyy-MM-dd HH:mm:ss' (after stripping) to ``timestamp_ntz``;
    any other form, an impossible date included, gives NULL."""
    text = strip(c)
    return F.when(text.rlike(DATETIME_TEXT), text.try_cast("timestamp_ntz"))


def split_list(c: Column | str, all_tokens: bool = False) -> Column:
    """Split comma-separated text into trimmed tokens.

    A list without a comma is one token.  Otherwise only the first and the last
    token are kept (both, even when equal) unless ``all_tokens`` is set.  NULL
    stays NULL.
    """
    parts = F.transform(F.split(_col(c), ",", -1), lambda t: strip(t))
    if all_tokens:
        return parts
    return F.when(
        F.size(parts) > 1, F.array(F.get(parts, 0), F.get(parts, F.size(parts) - 1))
    ).otherwise(parts)


def token_id(token: Column | str) -> Column:
    """The integer value of a plain-integer token, else NULL."""
    token = _col(token)
    return F.when(token.rlike(PLAIN_INTEGER), token.try_cast("bigint"))
