"""serieslake: a Spark-native lake for published statistical time series.

The package turns landed source material -- tab-delimited productivity series,
their code lookups, a JSON population feed and the directory listings they were
found in -- into raw, clean and analytical tables, and keeps the landing folder
in step with the source.  Every operator is a function of DataFrames built on
the DataFrame API or Spark SQL, so Catalyst plans it and the cluster runs it.

Sub-packages:

``functions``  column expressions (parsing, trimming, HTML and JSON helpers)
``sources``    readers and writers: TSV, JSON documents, tables, landed files
``operators``  relational building blocks: quality rules, joins, ranking,
               sequences, sketches, regression, hierarchies
``plans``      the layered datasets: raw, clean, analytical, quality reports,
               population feed history, file sync and the full refresh
``streaming``  incremental versions of the loads on Structured Streaming
``jobs``       one function per dataset, reading a folder of source tables
"""

__version__ = "0.1.0"
