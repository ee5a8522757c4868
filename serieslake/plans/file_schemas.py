"""Header drift of landed files, checked against versioned expected schemas.

Every landed tabular file starts with a header line.  ``SCHEMA_VERSIONS``
lists, per kind of file, the headers the readers understand, one entry per
version, as patterns per column (lookup files name their code and label
columns after the lookup, e.g. ``sector_code``/``sector_text``).  A file
drifts when its header, stripped and sanitised as the raw readers do, matches
no version of its kind; drifting files are quarantined so the raw layer does
not read them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from serieslake.functions.text import INVALID_NAME_CHARS

# Expected headers: kind, version, one regular expression per column.
SCHEMA_VERSIONS = [
    ("data", 1, ["series_id", "year", "period", "value", "footnote_codes"]),
    (
        "series",
        1,
        [
            "series_id", "seasonal", "sector_code", "class_code", "measure_code", "duration_code",
            "base_year", "footnote_codes", "begin_year", "begin_period", "end_year", "end_period",
        ],
    ),
    ("lookup", 1, [r"[a-z]+_code", r"[a-z]+_(text|name)", "display_level", "selectable", "sort_sequence"]),
    ("lookup", 2, ["code", "text", "display_level", "selectable", "sort_sequence"]),
]

# File kinds by name; documentation and retired files carry no table.
KIND_RULES = [
    (r"\.data\.", "data"),
    (r"\.series$", "series"),
    (r"\.(txt|contacts)$|\.retired\.|\.json$", None),
]


def file_kind(path: Column) -> Column:
    """'data', 'series' or 'lookup' from the file name; null for other files."""
    name = F.regexp_extract(path, "([^/]*)$", 1)
    kind = F.lit("lookup")
    for pattern, value in reversed(KIND_RULES):
        kind = F.when(name.rlike(pattern), F.lit(value)).otherwise(kind)
    return kind


def header_names(content: Column) -> Column:
    """The header line's column names, stripped and sanitised."""
    # single bytes as characters, so that no byte of the file can fail to decode
    line = F.regexp_replace(F.substring_index(F.decode(content, "ISO-8859-1"), "\n", 1), "\r$", "")
    text = F.encode(line, "ISO-8859-1").cast("string")
    first = F.when(F.is_valid_utf8(text), text).otherwise(line)
    return F.transform(
        F.split(first, "\t"),
        lambda n: F.regexp_replace(F.regexp_replace(n, r"^\s+|\s+$", ""), INVALID_NAME_CHARS.pattern, "_"),
    )


def schema_registry(spark: SparkSession) -> DataFrame:
    """``kind, version, patterns`` of the expected headers."""
    return spark.createDataFrame(SCHEMA_VERSIONS, "kind string, version int, patterns array<string>")


def header_drift(landed: DataFrame) -> DataFrame:
    """Per landed tabular file: header, matched schema version, drift and reason.

    ``landed`` has ``path`` and ``content``.  Columns: ``path, kind, header,
    schema_version`` (null when no version matches), ``drifted``, ``reason``
    ('column_count' or 'column_names').
    """
    files = landed.select(
        "path",
        file_kind(F.col("path")).alias("kind"),
        F.when(F.length("content") > 0, header_names(F.col("content"))).otherwise(F.array().cast("array<string>")).alias("header"),
    )
    files = files.filter(F.col("kind").isNotNull())
    registry = schema_registry(landed.sparkSession)
    candidates = files.join(registry, on="kind", how="left")
    same_count = F.size("header") == F.size("patterns")
    names_match = same_count & F.forall(
        F.zip_with(
            F.col("header"),
            F.col("patterns"),
            lambda h, p: F.coalesce(F.regexp_like(h, F.concat(F.lit("^("), p, F.lit(")$"))), F.lit(False)),
        ),
        lambda ok: ok,
    )
    scored = candidates.select(
        "path", "kind", "header", "version",
        F.coalesce(names_match, F.lit(False)).alias("_match"),
        F.coalesce(same_count, F.lit(False)).alias("_count"),
    )
    per_file = scored.groupBy("path", "kind", "header").agg(
        F.max(F.when(F.col("_match"), F.col("version"))).alias("schema_version"),
        F.max(F.col("_count")).alias("_any_count"),
    )
    drifted = F.col("schema_version").isNull()
    return per_file.select(
        "path",
        "kind",
        "header",
        "schema_version",
        drifted.alias("drifted"),
        F.when(drifted & (F.size("header") == 0), "empty")
        .when(drifted & ~F.col("_any_count"), "column_count")
        .when(drifted, "column_names")
        .alias("reason"),
    )


def quarantine_drifted(drift: DataFrame) -> DataFrame:
    """The drifted files: ``path, kind, header, reason``."""
    return drift.filter(F.col("drifted")).select("path", "kind", "header", "reason")
