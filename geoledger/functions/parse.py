"""Parsing of typed values out of raw text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from geoledger.functions.text import null_if_missing, strip_text

# yyyy-M-d, optionally one space and H:m:s.  ASCII digits only.
DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}(?: [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})?$"
# A signed decimal with optional fraction and exponent, or inf/infinity, any case.
NUMBER_PATTERN = r"(?i)^[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:e[+-]?[0-9]+)?|inf(?:inity)?)$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_token(c: Column | str) -> Column:
    """Missing tokens to NULL, then surrounding white space removed."""
    return strip_text(null_if_missing(_col(c)))


def parse_date(c: Column | str) -> Column:
    """The calendar day written as yyyy-M-d (optionally with H:m:s), else NULL.

    One guard pattern fixes the layout (four-digit year other than 0000, one- or two-digit
    fields); Spark's strict parser then rejects impossible days such as 2023-02-29 and times
    outside 0-23:0-59:0-59.  The time of day is dropped.
    """
    return parse_clean_date(clean_token(c))


def parse_clean_date(t: Column | str) -> Column:
    """`parse_date` of text already passed through `clean_token`."""
    t = _col(t)
    has_time = F.instr(t, " ") > 0
    day = F.when(has_time, F.to_date(F.try_to_timestamp(t, F.lit("yyyy-M-d H:m:s")))) \
        .otherwise(F.try_to_date(t, "yyyy-M-d"))
    return F.when(t.rlike(DATE_PATTERN), day)


def parse_number(c: Column | str) -> Column:
    """A double from decimal text (infinity allowed), else NULL; NaN and Java literals are refused."""
    return parse_clean_number(clean_token(c))


def parse_clean_number(t: Column | str) -> Column:
    """`parse_number` of text already passed through `clean_token`."""
    t = _col(t)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def parse_id(c: Column | str) -> Column:
    """The trimmed id as bigint, NULL when missing or not an integer."""
    t = clean_token(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def id_key(c: Column | str) -> Column:
    """Grouping key of an id: its integer value in plain digits, else its text; NULL when missing.

    `7`, `07` and ` 7 ` share the key `7`.
    """
    c = _col(c)
    t = clean_token(c)
    as_int = F.when(t.rlike(INTEGER_PATTERN), t.try_cast("decimal(38,0)").cast("string"))
    return F.when(t.isNotNull(), F.coalesce(as_int, c))
