"""Text parsing expressions for values that arrive as untyped, padded strings.

All helpers return Spark ``Column`` expressions, so they stay inside whole-stage
code generation.  Trimming removes ASCII spaces only (Spark's ``trim``), which is
what the source pads with; tabs and no-break spaces are data and are kept.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters allowed in a number's text.  A value passes when it is made of
# these only and Spark's strict cast accepts it, which rules out exponents,
# suffixes, hexadecimal and 'Infinity' without a regular expression per row.
_DIGITS = "0123456789"
_SIGNED_INT_CHARS = _DIGITS + "+-"
_DECIMAL_CHARS = _DIGITS + "+-."

# Characters that are replaced by '_' in column names: space, comma, semicolon,
# braces, parentheses, newline, tab and '='.
INVALID_NAME_CHARS = re.compile(r"[ ,;{}()\n\t=]")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """An empty string becomes null; everything else is unchanged."""
    c = col(c)
    return F.when(c != "", c)


def trim_spaces(c: str | Column) -> Column:
    """Removes leading and trailing ASCII spaces (not tabs or no-break spaces)."""
    return F.trim(col(c))


def clean_text(c: str | Column) -> Column:
    """Empty text is null, otherwise the text without surrounding spaces.

    An all-space value becomes '' and is kept: only a truly empty field is
    treated as missing.
    """
    return trim_spaces(blank_to_null(c))


def parse_int(c: str | Column, signed: bool = True) -> Column:
    """The 32-bit integer written in the text, or null.

    Surrounding spaces are allowed; anything but digits (with an optional sign
    when ``signed``) gives null, so '2013.0' and '2,013' are null.  Values out
    of range are null too.
    """
    t = trim_spaces(col(c))
    allowed = _SIGNED_INT_CHARS if signed else _DIGITS
    return F.when((t != "") & (F.translate(t, allowed, "") == ""), t.try_cast("int"))


def parse_decimal(c: str | Column) -> Column:
    """The double written as a plain decimal number, 'NaN' as NaN, else null.

    Surrounding spaces are ignored.  Placeholders such as '-' and any other
    text give null.
    """
    t = trim_spaces(col(c))
    plain = (t != "") & (F.translate(t, _DECIMAL_CHARS, "") == "")
    return F.when(plain | (t == "NaN"), t.try_cast("double"))


def compose_title(sep: str, *cols: str | Column) -> Column:
    """Joins the non-null parts with ``sep``; '' when every part is null."""
    return F.concat_ws(sep, *[col(c) for c in cols])


def sanitize_name(name: str) -> str:
    """Replaces characters that table formats reject in column names with '_'."""
    return INVALID_NAME_CHARS.sub("_", name)
