"""Raw layer: landed files read back as published, every column as text.

The series files are tab-delimited with padded header names.  Landing writes
rows exactly (padding included) and the reader strips and sanitises the
names, so the raw tables have stable, format-safe columns while keeping the
cells untouched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serieslake.sources.json_document import POPULATION_RECORD, records_from_payload
from serieslake.sources.tsv import read_landings, read_tsv, write_landings, write_tsv

HEADER_WIDTH = 12


def padded_header(columns: Sequence[str], width: int = HEADER_WIDTH) -> dict[str, str]:
    """Header text as the source writes it: names right-padded with spaces."""
    return {c: c.ljust(width) if len(c) < width else f"{c} " for c in columns}


def land_observations(observations: DataFrame, path: str) -> list[str]:
    """Writes observation rows as TSV, one folder per ``(source_file, landed_at)``.

    Returns the names in the files' header line.
    """
    cols = [c for c in observations.columns if c not in ("source_file", "landed_at")]
    header = padded_header(cols)
    write_landings(observations, path, header=header)
    return [header[c] for c in cols]


def read_observation_files(spark: SparkSession, path: str, header: Sequence[str] | None = None) -> DataFrame:
    """Raw observations with the ``source_file`` and ``landed_at`` of their file."""
    return read_landings(spark, path, header=header)


def land_table(df: DataFrame, path: str) -> None:
    """Writes a lookup or metadata table as TSV with a padded header."""
    write_tsv(df, path, header=padded_header(df.columns))


def read_table_file(spark: SparkSession, path: str) -> DataFrame:
    """Reads a landed TSV table: names stripped and sanitised, cells as text."""
    return read_tsv(spark, path)


def latest_payload(fetches: DataFrame) -> DataFrame:
    """The body of the latest successful fetch with a body (ties: larger id)."""
    ok = fetches.filter((F.col("http_status") == 200) & F.col("body").isNotNull())
    return ok.agg(
        F.max_by(F.col("body"), F.struct("fetched_at", "fetch_id")).alias("body")
    ).filter(F.col("body").isNotNull())


def raw_population_records(fetches: DataFrame) -> DataFrame:
    """Records of the landed population document, one row per ``data`` element.

    Columns ``Nation_ID, Nation, Year, Population, Slug_Nation``.  ``Year``
    is the text of its JSON value, padding kept; a missing field is null.
    """
    return records_from_payload(latest_payload(fetches), "body", POPULATION_RECORD)
