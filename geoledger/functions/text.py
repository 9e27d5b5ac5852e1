"""Text clean-up expressions for occurrence records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that count as missing, exactly as typed (the default missing-value markers of
# the CSV readers feeding this system): empty, NA, N/A, n/a, <NA>, #NA, #N/A, #N/A N/A, NULL,
# null, None, NaN, nan, -NaN, -nan, 1.#IND, -1.#IND, 1.#QNAN, -1.#QNAN.
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null", "None",
    "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Unicode white space plus the information separators U+001C..U+001F, which Python's
# str.strip also removes.  \A and \z anchor at the true ends (no line-terminator leeway).
_EDGE_SPACE = r"(?U)\A[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"
_ONLY_SPACE = r"(?U)\A[\s\x1c-\x1f]*\z"
_WORD_PIECES = r"(\p{L}+|\P{L}+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_missing(c: Column | str) -> Column:
    """The value, or NULL when it is NULL or one of MISSING_TOKENS."""
    c = _col(c)
    return F.when(~c.isin(*MISSING_TOKENS), c)


def is_missing(c: Column | str) -> Column:
    """True when the value is NULL or a missing token (never NULL itself)."""
    return null_if_missing(c).isNull()


def strip_text(c: Column | str) -> Column:
    """Remove surrounding Unicode white space (Spark's trim only removes ASCII spaces)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def is_blank(c: Column | str) -> Column:
    """True when the value is missing or made only of Unicode white space."""
    c = _col(c)
    return is_missing(c) | c.rlike(_ONLY_SPACE)


def title_case(c: Column | str) -> Column:
    """Upper-case the first letter of every maximal run of letters, lower-case the rest.

    Other characters are kept, so `embu-guaçu` gives `Embu-Guaçu` and `3a via` gives `3A Via`.
    """
    pieces = F.regexp_extract_all(_col(c), F.lit(_WORD_PIECES), F.lit(1))
    return F.array_join(F.transform(pieces, F.initcap), "")


def normalize_name(c: Column | str) -> Column:
    """Missing tokens to NULL, surrounding white space removed, then title case."""
    return title_case(strip_text(null_if_missing(c)))


def normalize_name_or_null(c: Column | str) -> Column:
    """Like normalize_name, but blank input (only white space) also gives NULL."""
    c = _col(c)
    return F.when(~is_blank(c), normalize_name(c))


def normalize_code(c: Column | str) -> Column:
    """Missing tokens to NULL, surrounding white space removed, upper case."""
    return F.upper(strip_text(null_if_missing(c)))


def html_escape(c: Column | str) -> Column:
    """Escape & < > " ' for HTML text; NULL prints as empty text."""
    c = F.coalesce(_col(c).cast("string"), F.lit(""))
    for ch, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        c = F.replace(c, F.lit(ch), F.lit(entity))
    return c


def word_set(c: Column | str) -> Column:
    """Distinct lower-cased maximal runs of letters and digits, as an array."""
    return F.array_distinct(F.regexp_extract_all(F.lower(_col(c)), F.lit(r"([\p{L}\p{Nd}]+)"), F.lit(1)))
