"""Tab-delimited text files: the published format of the series files.

Reading follows the source's conventions: a header line names the columns,
every cell is text, an empty field is null and padding inside cells is kept.
Header names are stripped of surrounding white space and then made safe for
table formats (see ``sanitize_columns``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from serieslake.functions.text import sanitize_name

# Reader options: header line, tab separator, every column as text.
READ_OPTIONS = {"header": "true", "sep": "\t", "inferSchema": "false"}

# Writer options that keep cells exactly: no trimming of padding, an empty
# string is written as an empty field and nulls likewise.
WRITE_OPTIONS = {
    "header": "true",
    "sep": "\t",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "",
}

# Every task moves its finished files to the target folder itself.
TASKS_COMMIT = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}

LANDING_COLUMN = "_landing"


def strip_headers(df: DataFrame) -> DataFrame:
    """Removes surrounding white space from every column name."""
    return df.toDF(*[c.strip() for c in df.columns])


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Replaces characters table formats reject in names with '_'.

    Renaming is positional, so names with dots or backticks are handled.  Two
    names that become equal raise ``ValueError`` instead of silently shadowing
    each other.
    """
    new = [sanitize_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, n in zip(df.columns, new):
        if n in seen:
            raise ValueError(f"columns {seen[n]!r} and {old!r} both become {n!r}")
        seen[n] = old
    return df.toDF(*new)


def read_tsv(
    spark: SparkSession,
    path: str | Sequence[str],
    options: Mapping[str, str] | None = None,
    with_file_path: bool = False,
    recursive: bool = True,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Reads tab-delimited files with a header; all columns are strings.

    ``path`` may be a file, a folder (read recursively) or a list of them.
    With ``recursive=False`` a folder's ``name=value`` subfolders become
    partition columns instead.  With ``with_file_path`` the column
    ``_file_path`` names each row's file.  A ``schema`` names the columns as the
    header does.
    """
    reader = spark.read.options(**READ_OPTIONS).option("recursiveFileLookup", str(recursive).lower())
    if options:
        reader = reader.options(**options)
    if schema:
        reader = reader.schema(schema)
    df = reader.csv(path if isinstance(path, str) else list(path))
    if with_file_path:
        df = df.withColumn("_file_path", F.col("_metadata.file_path"))
    df = sanitize_columns(strip_headers(df))
    return df


def write_tsv(
    df: DataFrame,
    path: str,
    header: Mapping[str, str] | None = None,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> None:
    """Writes ``df`` as tab-delimited text with a header line.

    ``header`` maps column names to the text written in the header (for
    example padded names, as the source publishes them).  Cells are written
    exactly, padding included.
    """
    if header:
        df = df.select(*[F.col(c).alias(header.get(c, c)) for c in df.columns])
    writer = df.write.mode("overwrite").options(**WRITE_OPTIONS, **(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def landing_key(source_file: str, landed_at: str) -> F.Column:
    """A folder-safe key for one landing: hex of the file name, '_', microseconds."""
    return F.concat(
        F.hex(F.col(source_file).cast("binary")),
        F.lit("_"),
        F.unix_micros(F.col(landed_at)).cast("string"),
    )


def write_landings(
    df: DataFrame,
    path: str,
    header: Mapping[str, str] | None = None,
    source_file: str = "source_file",
    landed_at: str = "landed_at",
) -> None:
    """Writes rows as TSV, one folder per landing ``(source_file, landed_at)``.

    A landing's rows are brought together first, so the number of files
    doesn't grow with the number of input tasks; adaptive execution splits a
    large landing over several tasks, each with a file of its own.  Tasks move
    their own files into place: one process would take long over so many folders.
    """
    keyed = df.withColumn(LANDING_COLUMN, landing_key(source_file, landed_at)).drop(
        source_file, landed_at
    )
    together = keyed.hint("rebalance", F.col(LANDING_COLUMN))
    write_tsv(together, path, header=header, partition_by=[LANDING_COLUMN], options=TASKS_COMMIT)


def read_landings(
    spark: SparkSession,
    path: str,
    source_file: str = "source_file",
    landed_at: str = "landed_at",
    header: Sequence[str] | None = None,
) -> DataFrame:
    """Reads files written by ``write_landings``; adds the landing columns back.

    The landing folder is read as a partition column (one value per file,
    always text because the key contains '_'), then decoded into
    ``source_file`` and ``landed_at``.  ``header`` holds the names as the files
    have them.  Given, every file is checked against it; otherwise Spark lists all
    files once more to find one with a header.
    """
    schema = T.StructType([T.StructField(name, T.StringType()) for name in [*(header or ()), LANDING_COLUMN]])
    df = read_tsv(spark, path, {"enforceSchema": "false"} if header else None, recursive=False, schema=schema if header else None)
    key = F.col(LANDING_COLUMN).cast("string")
    return df.select(
        *[c for c in df.columns if c != LANDING_COLUMN],
        F.unhex(F.substring_index(key, "_", 1)).cast("string").alias(source_file),
        F.timestamp_micros(F.substring_index(key, "_", -1).cast("bigint")).alias(landed_at),
    )
