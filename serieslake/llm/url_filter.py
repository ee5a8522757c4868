"""Allow and block lists for page addresses.

A list names hosts with an optional path prefix.  Every address is looked up
under its host and parent domains, cut to the lengths that listed entries have.
A blocked Bloom filter of the list rejects nearly all of those keys, and an
exact hash join removes the filter's false positives.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from serieslake.sources.tables import scratch_path

#: Bits set for an entry, all in one 64-bit block.
BITS_PER_ENTRY = 6
#: The filter has a block for each entry, but no more than this many (32 MB).
MOST_BLOCKS = 1 << 22


def host(url: Column) -> Column:
    """From after the first ``://`` to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: Column) -> Column:
    """From after the host to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _mask(key: Column) -> Column:
    """The bits of a key in its block, from six-bit slices of a second hash."""
    digest, mask = F.xxhash64(key, F.lit("bits")), F.lit(0).cast("bigint")
    for i in range(BITS_PER_ENTRY):
        bit = F.shiftrightunsigned(digest, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit))
    return mask


def judge(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Gives every page the verdict of the longest listed entry that its address fits.

    ``rules`` has ``rule`` (a host, ``/`` and an optional path prefix, such as
    ``example.org/en/``) and ``verdict``.  An entry fits its host and all
    subdomains if the address's path starts with the entry's.  Returns per page
    ``page_id``, ``host``, ``path``, ``rule`` (null if none fits) and
    ``verdict`` (``default`` if none fits).  An address that is null or has no
    ``://`` has an empty host and path.  Of entries listed twice, the least
    verdict counts.  A null rule is none; repeated pages are judged alike; other
    columns are not read.
    """
    spark = pages.sparkSession
    listed = rules.where("rule like '_%/%'").groupBy("rule").agg(F.min("verdict").alias("verdict"))
    labels, lengths = F.size(F.split(F.substring_index("rule", "/", 1), r"\.")), F.length("rule") - F.instr("rule", "/") + 1
    shapes = listed.select(labels, lengths).distinct().collect()
    blocks = min(MOST_BLOCKS, 1 << listed.count().bit_length())
    block = F.pmod(F.xxhash64("rule"), F.lit(blocks))
    words = np.zeros(blocks, np.int64)
    for row in listed.groupBy(block.alias("block")).agg(F.bit_or(_mask(F.col("rule"))).alias("bits")).toLocalIterator():
        words[row.block] = row.bits
    shared = spark.sparkContext.broadcast(words)

    @F.pandas_udf(BooleanType())
    def maybe_listed(at: pd.Series, mask: pd.Series) -> pd.Series:
        return pd.Series(shared.value[at.to_numpy()] & mask.to_numpy() == mask.to_numpy())

    judged = pages.select("page_id", host(pages["url"]).alias("host"), path(pages["url"]).alias("path"))
    # an entry that fits is the last labels of the host and the first characters of the path
    cuts = [
        F.when(
            (F.size(F.split("host", r"\.")) >= n) & (F.length("path") >= m),
            F.concat(F.substring_index("host", ".", -n), F.substring("path", 1, m)),
        )
        for n, m in shapes
    ]
    addresses = judged.where("host != ''").select("host", "path").distinct()
    keys = addresses.select("host", "path", F.explode(F.array(*cuts).cast("array<string>")).alias("rule"))
    possible = keys.where("rule is not null").where(maybe_listed(block, _mask(F.col("rule"))))
    best = possible.join(listed, "rule").groupBy("host", "path").agg(
        F.max(F.struct(F.length("rule").alias("length"), "rule", "verdict")).alias("best")
    )
    # written first, so that the join below can split an address that very many pages have
    folder = scratch_path(spark, "judged-addresses")
    best.write.parquet(folder)
    return judged.join(spark.read.parquet(folder), ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
