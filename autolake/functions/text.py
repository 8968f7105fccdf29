"""Column expressions that parse the text fields of the raw files.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
Regular expressions are Java patterns anchored with ``^`` and ``\\z``: ``$`` would also accept a
trailing line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns for numbers written as text.
DECIMAL_WITH_EXPONENT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
DECIMAL_PLAIN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"

NBSP = " "
EURO = "€"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c: Column | str, allow_exponent: bool = True) -> Column:
    """Text -> double when it is a decimal number; anything else (``NaN``, ``?``, spaces) -> NULL."""
    c = _col(c)
    pattern = DECIMAL_WITH_EXPONENT if allow_exponent else DECIMAL_PLAIN
    return F.when(c.rlike(pattern), c.try_cast("double"))


def parse_strict_int(c: Column | str) -> Column:
    """Text -> int when it is an optional sign and digits within 32-bit range, else NULL."""
    c = _col(c)
    return F.when(c.rlike(SIGNED_DIGITS), c.try_cast("int"))


def is_strict_int(c: Column | str) -> Column:
    """True when ``parse_strict_int`` succeeds; NULL text gives false."""
    return F.coalesce(parse_strict_int(c).isNotNull(), F.lit(False))


def truncate_after_marker(c: Column | str, marker: str = EURO) -> Column:
    """Drop whatever follows the first ``marker``; the marker itself stays."""
    c = _col(c)
    pos = F.instr(c, marker)
    return F.when(pos > 0, F.substring(c, F.lit(1), pos)).otherwise(c)


def strip_chars(c: Column | str, chars: str) -> Column:
    """Remove every occurrence of each character in ``chars``."""
    return F.translate(_col(c), chars, "")


def parse_amount(c: Column | str, strip: str) -> Column:
    """Amount text such as ``-6 000€`` -> double after removing ``strip``; bad text -> NULL."""
    return parse_decimal(strip_chars(c, strip), allow_exponent=False)


def split_token(c: Column | str, index: int, sep: str = " ") -> Column:
    """The ``index``-th piece of the text split on each single ``sep``; NULL past the end.

    The empty text is one empty piece (Spark's ``split`` would return no piece at all).
    """
    c = _col(c)
    piece = F.get(F.split(c, sep_regex(sep), -1), index)
    if index == 0:
        return F.when(c == "", F.lit("")).otherwise(piece)
    return piece


def sep_regex(sep: str) -> str:
    special = set(r".^$*+?()[]{}|\\")
    return "".join("\\" + ch if ch in special else ch for ch in sep)


def normalize_key(c: Column | str) -> Column:
    """Join key normalisation: upper case."""
    return F.upper(_col(c))


def strict_flag(c: Column | str) -> Column:
    """True only for ``true`` in any letter case; everything else, NULL included, is false."""
    return F.coalesce(F.lower(_col(c)) == "true", F.lit(False))


def blank_to_null(c: Column | str) -> Column:
    """Only the exact empty string becomes NULL."""
    return F.nullif(_col(c), F.lit(""))
