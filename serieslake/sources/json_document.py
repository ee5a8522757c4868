"""JSON documents: the population feed's payloads.

A payload is one JSON object whose ``data`` array holds the records.  The same
parsing is offered for files (``read_json_document``) and for payload text held
in a column (``records_from_payload``), so landed files and the archive of feed
responses give identical rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from serieslake.sources.tsv import sanitize_columns

# Record fields of the population feed, as the feed names them.
POPULATION_FIELDS = ["Nation ID", "Nation", "Year", "Population", "Slug Nation"]

# Year is kept as the text of its JSON value (number or string); Population is
# a JSON number.
POPULATION_RECORD = T.StructType(
    [
        T.StructField("Nation ID", T.StringType()),
        T.StructField("Nation", T.StringType()),
        T.StructField("Year", T.StringType()),
        T.StructField("Population", T.DoubleType()),
        T.StructField("Slug Nation", T.StringType()),
    ]
)

POPULATION_DOCUMENT = T.StructType(
    [T.StructField("data", T.ArrayType(POPULATION_RECORD))]
)


def explode_records(df: DataFrame, array_col: str | Column, keep: list[str] | None = None) -> DataFrame:
    """One row per array element, its struct fields as columns.

    A null or empty array gives no row; a null element gives an all-null row.
    ``keep`` names columns carried onto every row.
    """
    keep = keep or []
    arr = F.col(array_col) if isinstance(array_col, str) else array_col
    return df.select(*keep, F.explode(arr).alias("_record")).select(*keep, "_record.*")


def records_from_payload(
    df: DataFrame,
    payload_col: str,
    record_schema: T.StructType = POPULATION_RECORD,
    keep: list[str] | None = None,
) -> DataFrame:
    """Parses JSON payload text and flattens its ``data`` array.

    A payload that is not a JSON object with a ``data`` array (an error page,
    a truncated body, ``"data": []``) contributes no rows.  Field names are
    sanitised as for the other raw tables ('Nation ID' becomes 'Nation_ID').
    """
    doc_schema = T.StructType([T.StructField("data", T.ArrayType(record_schema))])
    parsed = df.withColumn("_doc", F.from_json(F.col(payload_col), doc_schema))
    return sanitize_columns(explode_records(parsed, F.col("_doc.data"), keep=keep))


def read_json_document(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Reads whole JSON documents (one per file) as one row each.

    Without a schema, field types are inferred and come out in alphabetical
    order; pass one to fix names and types.
    """
    reader = spark.read.option("multiLine", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def records_from_document(
    spark: SparkSession,
    path: str,
    record_schema: T.StructType | None = POPULATION_RECORD,
) -> DataFrame:
    """Reads a landed JSON document and flattens its ``data`` array."""
    schema = None
    if record_schema is not None:
        schema = T.StructType([T.StructField("data", T.ArrayType(record_schema))])
    doc = read_json_document(spark, path, schema)
    if "data" not in doc.columns:
        return spark.createDataFrame([], record_schema or T.StructType([])).transform(sanitize_columns)
    return sanitize_columns(explode_records(doc, "data"))
