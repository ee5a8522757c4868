"""Anchor extraction from directory listing pages, as column expressions.

Listing pages are simple, generated HTML.  The expressions below read them
without a parser, with Java regular expressions evaluated by Spark:

* comments, scripts and styles are removed first (an unclosed one runs to the
  end of the page), so anchors inside them are ignored;
* an anchor is an ``<a>`` start tag in any letter case whose tag is complete;
  its text runs to the next ``</a>`` or ``<a>`` tag or to the end of a truncated page;
* ``href`` may be double-quoted, single-quoted or bare; it is '' when absent;
* nested tags are removed from the text, and character references (``&amp;``,
  ``&#39;``, ``&#x41;``, ``&period;``) are decoded by the names of HTML 5, of which
  some old ones need no semicolon.

Markup that a browser would repair (an anchor nested in another, '>' inside
an unquoted attribute) may be read differently.
"""

from __future__ import annotations

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

_COMMENT = r"(?s)<!--.*?(?:-->|\z)"
# Possessive runs never go back, so that a tag of any length is read without recursion.
_INSIDE_TAG = r"(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+"
_SCRIPT_STYLE = r"(?is)<(script|style)\b" + _INSIDE_TAG + r">.*?(?:</\1\s*>|\z)"
_START_TAG = r"<a(?:[\s/]" + _INSIDE_TAG + r")?>"
_ANCHOR = r"(?is)" + _START_TAG + r"[^<]*+(?:(?!</a\s*>|" + _START_TAG + r")<[^<]*+)*+(?:</a\s*>)?"
_PARTS = r"(?is)^(" + _START_TAG + r")(.*?)(?:</a\s*>)?$"
_ATTRIBUTE = r"=?+[^\s=>/]++(?:\s*+=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s\"'>]++))?+"
_HREF = r"(?is)^<a(?:[\s/]*+(?!href\s*+=)" + _ATTRIBUTE + r")*+[\s/]*+href\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))"
_TAG = r"<[^>]*>"
# Names that count without a semicolon, the longest first.
_OPEN_NAMES = "^(?:" + "|".join(sorted((n for n in html5 if not n.endswith(";")), key=len, reverse=True)) + ")"


def _character(code: Column) -> Column:
    """The character of a numeric reference; '' for one that no text may hold."""
    windows = F.array(*[F.lit(bytes([i]).decode("cp1252", "ignore") or chr(i)) for i in range(0x80, 0xA0)])
    unusable = code.isNull() | (code == 0) | (code > 0x10FFFF) | code.between(0xD800, 0xDFFF)
    forbidden = (
        code.between(1, 8) | (code == 0x0B) | code.between(0x0E, 0x1F) | (code == 0x7F) | code.between(0xFDD0, 0xFDEF)
        | (code.bitwiseAND(F.lit(0xFFFE)) == 0xFFFE)
    )
    return (
        F.when(unusable, "\ufffd")
        .when(code.between(0x80, 0x9F), F.get(windows, (code - 0x80).cast("int")))
        .when(forbidden, "")
        .otherwise(F.decode(F.unhex(F.concat(F.lit("0000FEFF"), F.lpad(F.hex(code), 8, "0"))), "UTF-32"))
    )


def _reference(part: Column) -> Column:
    """The text after an ampersand, with the reference it begins with decoded."""
    number, digits = F.regexp_extract(part, r"^#(?:[xX][0-9a-fA-F]+|[0-9]+);?", 0), F.regexp_extract(part, r"^#[xX]?0*([0-9a-fA-F]*)", 1)
    hexadecimal = F.lower(F.substring(part, 2, 1)) == "x"
    # 16 hexadecimal digits wrap round to a negative number
    code = F.when(F.length(digits) < 16, F.conv(digits, 16, 10).try_cast("bigint"))
    code = F.when(hexadecimal, code).otherwise(F.regexp_extract(part, r"^#0*([0-9]*)", 1).try_cast("bigint"))
    code = F.when(F.regexp_like(part, F.lit(r"^#[xX]?0+(?![0-9a-fA-F])")), F.lit(0).cast("bigint")).otherwise(code)
    names = F.from_json(F.lit(json.dumps(html5)), "map<string,string>")
    closed, open_ = F.regexp_extract(part, r"^[^\t\n\f <&#;]{1,32};", 0), F.regexp_extract(part, _OPEN_NAMES, 0)
    return (
        F.when(number != "", F.concat(_character(code), F.substr(part, F.length(number) + 1)))
        .when(F.try_element_at(names, closed).isNotNull(), F.concat(F.try_element_at(names, closed), F.substr(part, F.length(closed) + 1)))
        .when(open_ != "", F.concat(F.try_element_at(names, open_), F.substr(part, F.length(open_) + 1)))
        .otherwise(F.concat(F.lit("&"), part))
    )


def unescape_html(c: Column) -> Column:
    """Decodes all character references of HTML 5, also those without a semicolon."""
    parts = F.split(c, "&")
    decoded = F.concat(F.get(parts, F.lit(0)), F.array_join(F.transform(F.slice(parts, 2, F.size(parts)), _reference), ""))
    return F.when(F.contains(c, F.lit("&")), decoded).otherwise(c)


def visible_markup(html: Column) -> Column:
    """The page without comments, scripts and styles."""
    return F.regexp_replace(F.regexp_replace(html, _COMMENT, ""), _SCRIPT_STYLE, "")


def anchors(html: Column) -> Column:
    """Array of the page's anchors as markup, start tag through end tag."""
    return F.regexp_extract_all(visible_markup(html), F.lit(_ANCHOR), 0)


def anchor_href(anchor: Column) -> Column:
    """The decoded ``href`` of an anchor's start tag; '' when it has none."""
    tag = F.regexp_extract(anchor, _PARTS, 1)
    raw = F.concat(
        F.regexp_extract(tag, _HREF, 1),
        F.regexp_extract(tag, _HREF, 2),
        F.regexp_extract(tag, _HREF, 3),
    )
    return unescape_html(raw)


def anchor_text(anchor: Column) -> Column:
    """The anchor's text: nested tags removed, references decoded, spaces kept."""
    inner = F.regexp_extract(anchor, _PARTS, 2)
    return unescape_html(F.regexp_replace(inner, _TAG, ""))
