"""Clean layer: trimmed, typed and quality-filtered tables.

Parsing rules (shared by the quality reports, so counts always agree):

* an empty field is null in every column;
* text loses leading and trailing ASCII spaces only, so an all-space series
  id becomes '' and is kept;
* ``year`` is an integer written with digits (and an optional sign); text
  such as '2013.0' is malformed and becomes null;
* ``value`` is a plain decimal number or 'NaN'; placeholders such as '-' are
  null.

Hard rules drop a row when ``series_id``, ``year`` or ``value`` is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serieslake.functions.text import clean_text, parse_decimal, parse_int, trim_spaces
from serieslake.operators.columns import by_position, map_columns
from serieslake.operators.quality import Rule, require_not_null

OBSERVATION_COLUMNS = ["series_id", "year", "period", "value", "footnote_codes"]
# Period codes of the four quarters; Q05 is the annual figure.
QUARTERS = ["Q01", "Q02", "Q03", "Q04"]
KNOWN_PERIODS = ["Q01", "Q02", "Q03", "Q04", "Q05"]


def observation_exprs() -> list:
    """The typed observation columns as expressions over the raw columns."""
    return [
        clean_text("series_id").alias("series_id"),
        parse_int(F.col("year")).alias("year"),
        clean_text("period").alias("period"),
        parse_decimal(F.col("value")).alias("value"),
        clean_text("footnote_codes").alias("footnote_codes"),
    ]


def parse_observations(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed observation columns (before any filter), plus ``keep`` unchanged."""
    return raw.select(*observation_exprs(), *(keep or []))


def evaluate_once(df: DataFrame, columns: list) -> DataFrame:
    """Projects ``columns`` so that later filters cannot be pushed beneath them.

    Catalyst moves a filter below the projection it reads from by
    substituting the projected expressions, so a filter on parsed columns
    would parse every row twice (once to filter, once to project).  Emitting
    the row through a one-element generator keeps the filter above it and
    each row is parsed once.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))


def observation_rules() -> list[Rule]:
    """Rules over parsed observations; the first three are hard."""
    period = F.col("period")
    return [
        Rule("series_id_missing", F.col("series_id").isNull(), True),
        Rule("year_invalid", F.col("year").isNull(), True),
        Rule("value_invalid", F.col("value").isNull(), True),
        Rule("value_nan", F.isnan(F.col("value")), False),
        Rule("period_missing", period.isNull(), False),
        Rule("period_unknown", period.isNotNull() & ~period.isin(KNOWN_PERIODS), False),
    ]


def clean_observations(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Clean observations: ``series_id, year, period, value, footnote_codes``.

    Repeated rows are all kept; ``keep`` carries extra raw columns (such as
    the landing) through unchanged.
    """
    keep = keep or []
    # Year and value are parsed once, behind a generator; the id rule needs no
    # parsing (an empty field is null), so it is checked on the raw column and
    # pushed into the scan.  Columns a query does not use are still pruned.
    others = [c for c in raw.columns if c not in ("year", "value")]
    typed = raw.select(
        *others,
        F.inline(
            F.array(
                F.struct(
                    parse_int(F.col("year")).alias("_year"),
                    parse_decimal(F.col("value")).alias("_value"),
                )
            )
        ),
    )
    kept = typed.filter(
        F.col("series_id").isNotNull() & (F.col("series_id") != "")
        & F.col("_year").isNotNull() & F.col("_value").isNotNull()
    )
    return kept.select(
        clean_text("series_id").alias("series_id"),
        F.col("_year").alias("year"),
        clean_text("period").alias("period"),
        F.col("_value").alias("value"),
        clean_text("footnote_codes").alias("footnote_codes"),
        *keep,
    )


def clean_series(raw: DataFrame) -> DataFrame:
    """Every text column trimmed (empty is null); rows without an id dropped.

    Repeated rows and ids stay, and codes keep their text ('1' is not '01').
    """
    return require_not_null(map_columns(raw, "string", clean_text), ["series_id"])


def clean_sector(raw: DataFrame) -> DataFrame:
    """``sector_code, sector_name`` from the lookup's first two columns."""
    return map_columns(by_position(raw, "sector_code", "sector_name"), "string", trim_spaces)


def clean_measure(raw: DataFrame) -> DataFrame:
    """``measure_code, measure_text`` from the lookup's first two columns."""
    return map_columns(by_position(raw, "measure_code", "measure_text"), "string", trim_spaces)


def clean_population(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``nation_id, nation, year, population`` from raw population records.

    ``year`` must be written with digits only; ``population`` is truncated
    toward zero.  Records without year or population are dropped; repeated
    records and several nations are all kept.
    """
    keep = keep or []
    typed = raw.select(
        *keep,
        trim_spaces("Nation_ID").alias("nation_id"),
        trim_spaces("Nation").alias("nation"),
        parse_int(F.col("Year"), signed=False).alias("year"),
        F.col("Population").try_cast("bigint").alias("population"),
    )
    return require_not_null(typed, ["year", "population"])
