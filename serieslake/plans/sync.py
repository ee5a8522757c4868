"""Keeping the landing folder in step with the source, as Spark jobs.

The source publishes directory listing pages and files; the population feed
publishes one document.  Syncing is split into plain DataFrame steps:

1. ``extract_links`` / ``listing_items``: the names each listing page shows;
2. ``build_manifest``: each directory's current listing as source URLs and
   landing paths;
3. ``plan_by_size`` / ``plan_by_hash``: per file, copy or skip (or fail when
   the source cannot be read);
4. ``apply_plan``: executors copy the files to copy, atomically;
5. ``sync_summary``: counts of skipped, downloaded and failed files.

``ingest`` runs them for every directory (by size) and for the population
document (by digest).  Nothing is ever deleted from the landing folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serieslake.functions.html import anchor_href, anchor_text, anchors
from serieslake.operators.sequences import with_previous
from serieslake.sources.files import list_landed_files, read_landed_file, write_files

SKIPPED, DOWNLOADED, FAILED = "SKIPPED", "DOWNLOADED", "FAILED"
# Link names that are navigation, not files: the parents of the series
# directories and the relative directory names.
NAVIGATION_NAMES = ("pub", "time.series", "pr", ".", "..")
PARENT_LINK_TEXT = "[To Parent Directory]"
# Where the population document is landed, relative to the landing root.
POPULATION_DOCUMENT = "population/population_data.json"
# Bucket of the fetch sequences: fetches of one hour.
SEQUENCE_BUCKET = "hour"


# ---------------------------------------------------------------- listings

def extract_links(pages: DataFrame) -> DataFrame:
    """``page_id, page_url, href, text`` for every anchor of successful pages."""
    ok = pages.filter(F.col("http_status") == 200)
    exploded = ok.select("page_id", "page_url", F.explode(anchors(F.col("html"))).alias("_a"))
    return exploded.select(
        "page_id",
        "page_url",
        anchor_href(F.col("_a")).alias("href"),
        anchor_text(F.col("_a")).alias("text"),
    )


def link_name(href: F.Column) -> F.Column:
    """The last non-empty path segment of ``href`` (after stripping '/'); null if none."""
    segments = F.filter(F.split(F.regexp_replace(href, "^/+|/+$", ""), "/"), lambda s: s != "")
    return F.when(F.size(segments) > 0, F.element_at(segments, -1))


def _is_file_link(skip_names: Sequence[str]):
    def keep(link: F.Column) -> F.Column:
        name = link_name(link["href"])
        return (
            name.isNotNull()
            & ~name.isin(list(skip_names))
            & ~link["href"].startswith("?")
            & ~link["text"].contains(PARENT_LINK_TEXT)
        )

    return keep


def page_names(pages: DataFrame, skip_names: Sequence[str] = NAVIGATION_NAMES) -> DataFrame:
    """Successful pages with ``names``: the distinct file names each one lists.

    Computed per page with array functions, so deduplication needs no
    shuffle and works unchanged on a stream of pages.
    """
    ok = pages.filter(F.col("http_status") == 200)
    links = F.transform(
        anchors(F.col("html")),
        lambda a: F.struct(anchor_href(a).alias("href"), anchor_text(a).alias("text")),
    )
    names = F.array_distinct(
        F.transform(F.filter(links, _is_file_link(skip_names)), lambda l: link_name(l["href"]))
    )
    return ok.select(*[c for c in pages.columns if c != "html"], names.alias("names"))


def listing_items(links: DataFrame, skip_names: Sequence[str] = NAVIGATION_NAMES) -> DataFrame:
    """``page_id, page_url, name``: distinct file names listed on each page.

    Navigation links are dropped: no path segment, a name in ``skip_names``,
    an ``href`` starting with '?' or a parent-directory link text.  Queries,
    fragments and percent escapes stay in the name.
    """
    named = links.withColumn("name", link_name(F.col("href")))
    keep = _is_file_link(skip_names)(F.struct("href", "text"))
    return named.filter(keep).select("page_id", "page_url", "name").distinct()


def page_items(pages: DataFrame, skip_names: Sequence[str] = NAVIGATION_NAMES) -> DataFrame:
    """``page_id, page_url, name`` straight from pages, without a shuffle."""
    return page_names(pages, skip_names).select(
        "page_id", "page_url", F.explode("names").alias("name")
    )


def current_listings(pages: DataFrame) -> DataFrame:
    """The latest fetch of every directory: ``page_url, page_id, http_status``.

    Ties on ``fetched_at`` go to the larger ``page_id``.
    """
    latest = pages.groupBy("page_url").agg(
        F.max_by(F.struct("page_id", "http_status"), F.struct("fetched_at", "page_id")).alias("_l")
    )
    return latest.select("page_url", "_l.page_id", "_l.http_status")


def target_path() -> F.Column:
    """Where a listed file lands: its directory's last path segment, '/', and its name."""
    return F.concat(F.regexp_extract("page_url", "([^/]+)/*$", 1), F.lit("/"), "name").alias("target_path")


def build_manifest(pages: DataFrame) -> DataFrame:
    """``page_url, name, source_url, target_path`` of every current listing.

    Only directories whose current fetch succeeded take part.
    """
    current = current_listings(pages).filter(F.col("http_status") == 200).select("page_id")
    current_pages = pages.join(current, on="page_id", how="left_semi")
    items = page_items(current_pages)
    return items.select(
        "page_url",
        "name",
        F.concat(F.col("page_url"), F.col("name")).alias("source_url"),
        target_path(),
    )


def failed_listings(pages: DataFrame) -> DataFrame:
    """Directories whose current listing fetch failed: ``page_url``."""
    return current_listings(pages).filter(
        F.col("http_status").isNull() | (F.col("http_status") != 200)
    ).select("page_url")


# ---------------------------------------------------------------- plans

def _readable(status: F.Column) -> F.Column:
    return F.coalesce(status == 200, F.lit(False))


def plan_by_size(manifest: DataFrame, remote: DataFrame, landed: DataFrame) -> DataFrame:
    """``target_path, source_url, remote_size, landed_size, status`` per manifest row.

    FAILED when the source has no readable file; SKIPPED when a landed file
    exists and the remote size is known, above 0 and equal to it; otherwise
    DOWNLOADED.  Same-size edits are therefore skipped and unknown or zero
    sizes always copied.
    """
    r = remote.select(
        F.col("file_url").alias("source_url"),
        F.col("content_length").alias("remote_size"),
        F.col("http_status").alias("_remote_status"),
    )
    l = landed.select(F.col("path").alias("target_path"), F.col("size").alias("landed_size"), F.lit(True).alias("_landed"))
    joined = manifest.join(r, on="source_url", how="left").join(l, on="target_path", how="left")
    status = (
        F.when(~_readable(F.col("_remote_status")), FAILED)
        .when(
            F.col("_landed").isNotNull()
            & (F.col("remote_size") > 0)
            & (F.col("remote_size") == F.col("landed_size")),
            SKIPPED,
        )
        .otherwise(DOWNLOADED)
    )
    return joined.select("target_path", "source_url", "remote_size", "landed_size", status.alias("status"))


def plan_by_hash(manifest: DataFrame, remote: DataFrame, landed: DataFrame) -> DataFrame:
    """``target_path, remote_md5, landed_md5, status`` per manifest row.

    Digests are computed where the bytes are read, so only 32-character
    digests reach the join.  SKIPPED when a landed file exists with the same
    digest; FAILED when the source has no readable file; else DOWNLOADED.
    """
    r = remote.select(
        F.col("file_url").alias("source_url"),
        F.md5(F.col("content")).alias("remote_md5"),
        F.col("http_status").alias("_remote_status"),
    )
    l = landed.select(F.col("path").alias("target_path"), F.md5(F.col("content")).alias("landed_md5"), F.lit(True).alias("_landed"))
    joined = manifest.join(r, on="source_url", how="left").join(l, on="target_path", how="left")
    status = (
        F.when(~_readable(F.col("_remote_status")), FAILED)
        .when(F.col("_landed").isNotNull() & (F.col("remote_md5") == F.col("landed_md5")), SKIPPED)
        .otherwise(DOWNLOADED)
    )
    return joined.select("target_path", "source_url", "remote_md5", "landed_md5", status.alias("status"))


# ---------------------------------------------------------------- applying a plan

def apply_plan(plan: DataFrame, remote: DataFrame, root: str) -> DataFrame:
    """Copies DOWNLOADED files into ``root``; ``target_path, status, error`` per row.

    A copy that cannot be written turns its row FAILED with the error text;
    SKIPPED and FAILED rows are left untouched.  The result is lazy: store it
    once (``store_results``) so the copies run once.
    """
    contents = remote.select(F.col("file_url").alias("source_url"), "content")
    to_copy = plan.filter(F.col("status") == DOWNLOADED).join(contents, on="source_url", how="inner")
    written = write_files(to_copy, root)
    copied = written.select(
        "target_path",
        F.when(F.col("written"), F.lit(DOWNLOADED)).otherwise(F.lit(FAILED)).alias("status"),
        "error",
    )
    untouched = plan.filter(F.col("status") != DOWNLOADED).select(
        "target_path", "status", F.lit(None).cast("string").alias("error")
    )
    return copied.unionByName(untouched)


def sync_summary(results: DataFrame) -> DataFrame:
    """One row: ``skipped, downloaded, failed`` counts of a status column."""
    return results.agg(
        F.count_if(F.col("status") == SKIPPED).alias("skipped"),
        F.count_if(F.col("status") == DOWNLOADED).alias("downloaded"),
        F.count_if(F.col("status") == FAILED).alias("failed"),
    )


# ---------------------------------------------------------------- population document

def landed_document_md5(spark: SparkSession, root: str, document: str = POPULATION_DOCUMENT) -> DataFrame:
    """``landed_md5`` of the landed document (no row when it is absent)."""
    return read_landed_file(spark, root, document).select(F.md5("content").alias("landed_md5"))


def payload_plan(fetches: DataFrame, landed_md5: str | None, document: str = POPULATION_DOCUMENT) -> DataFrame:
    """The latest feed response, planned by digest against the landed document.

    ``landed_md5`` is the digest of the landed document (None when absent).
    Returns ``target_path, status, body``: FAILED without a successful body,
    SKIPPED when the body's MD5 equals the landed document's, else
    DOWNLOADED.
    """
    latest = fetches.agg(
        F.max_by(F.struct("http_status", "body"), F.struct("fetched_at", "fetch_id")).alias("_f")
    ).filter(F.col("_f").isNotNull())
    ok = F.coalesce(F.col("_f.http_status") == 200, F.lit(False)) & F.col("_f.body").isNotNull()
    status = (
        F.when(~ok, FAILED)
        .when(F.md5(F.col("_f.body")) == F.lit(landed_md5).cast("string"), SKIPPED)
        .otherwise(DOWNLOADED)
    )
    return latest.select(F.lit(document).alias("target_path"), status.alias("status"), F.col("_f.body").alias("body"))


def apply_payload(plan: DataFrame, root: str) -> DataFrame:
    """Writes a DOWNLOADED payload (UTF-8) to the landing folder; final statuses."""
    to_write = plan.filter(F.col("status") == DOWNLOADED).select(
        "target_path", F.encode(F.col("body"), "UTF-8").alias("content")
    )
    written = write_files(to_write, root).select(
        "target_path",
        F.when(F.col("written"), F.lit(DOWNLOADED)).otherwise(F.lit(FAILED)).alias("status"),
        "error",
    )
    untouched = plan.filter(F.col("status") != DOWNLOADED).select(
        "target_path", "status", F.lit(None).cast("string").alias("error")
    )
    return written.unionByName(untouched)


# ---------------------------------------------------------------- history views

def landed_only_files(landed: DataFrame, manifest: DataFrame, document: str = POPULATION_DOCUMENT) -> DataFrame:
    """Landed files no current listing names (a sync leaves them in place)."""
    listed = manifest.select(F.col("target_path").alias("path"))
    return (
        landed.filter(F.col("path") != document)
        .join(listed, on="path", how="left_anti")
        .select("path", "size", "modified_at")
    )


def listing_snapshot_diff(pages: DataFrame) -> DataFrame:
    """Names added and removed between consecutive successful fetches of a directory.

    Each fetch is reduced to its array of distinct names; the previous
    fetch's array comes from the bucketed lag of ``operators.sequences`` (so
    a directory fetched very often is not sorted by a single task), and the
    changes are the two set differences of the arrays.
    """
    fetches = page_names(pages).select("page_url", "page_id", "fetched_at", "names")
    with_prev = with_previous(
        fetches,
        ["page_url"],
        ["fetched_at", "page_id"],
        "names",
        F.date_trunc(SEQUENCE_BUCKET, F.col("fetched_at")),
        out="prev_names",
    )
    previous = F.coalesce(F.col("prev_names"), F.array().cast("array<string>"))
    changes = F.concat(
        F.transform(F.array_except("names", previous), lambda n: F.struct(n.alias("name"), F.lit("added").alias("change"))),
        F.transform(F.array_except(previous, "names"), lambda n: F.struct(n.alias("name"), F.lit("removed").alias("change"))),
    )
    return with_prev.select("page_url", "page_id", "fetched_at", F.inline(changes))


def payload_change_log(fetches: DataFrame, initial_md5: str | None) -> DataFrame:
    """Replays the digest policy over every feed response, oldest first.

    ``fetch_id, fetched_at, body_md5, status``.  A response without a
    successful body is FAILED; otherwise it is SKIPPED when its digest equals
    the current document's (the latest earlier non-failed body, or
    ``initial_md5`` before the first), else DOWNLOADED.
    """
    with_md5 = fetches.select(
        "fetch_id",
        "fetched_at",
        F.md5(F.col("body")).alias("body_md5"),
        (F.coalesce(F.col("http_status") == 200, F.lit(False)) & F.col("body").isNotNull()).alias("_ok"),
    )
    good = with_previous(
        with_md5.filter("_ok"),
        [],
        ["fetched_at", "fetch_id"],
        "body_md5",
        F.date_trunc(SEQUENCE_BUCKET, F.col("fetched_at")),
        out="_prev",
    )
    current_md5 = F.coalesce(F.col("_prev"), F.lit(initial_md5).cast("string"))
    good = good.select(
        "fetch_id",
        "fetched_at",
        "body_md5",
        F.when(F.col("body_md5").eqNullSafe(current_md5), SKIPPED).otherwise(DOWNLOADED).alias("status"),
    )
    failed = with_md5.filter(~F.col("_ok")).select(
        "fetch_id", "fetched_at", "body_md5", F.lit(FAILED).alias("status")
    )
    return good.unionByName(failed)


# ---------------------------------------------------------------- one sync run

def ingest(
    spark: SparkSession,
    pages: DataFrame,
    remote: DataFrame,
    fetches: DataFrame,
    root: str,
    work_dir: str,
) -> DataFrame:
    """Syncs every listed directory by size and the population document by digest.

    Directories whose current listing failed count one FAILED each.  The plan
    is stored in ``work_dir`` before any copy starts (so it reflects the
    folder as found), the copies run on executors, and their outcomes are
    stored once in ``work_dir`` before the counts are taken.  Returns the
    one-row summary ``skipped, downloaded, failed``.
    """
    manifest = build_manifest(pages)
    landed = list_landed_files(spark, root)
    file_plan = plan_by_size(manifest, remote, landed)
    landed = landed_document_md5(spark, root).first()
    doc_plan = payload_plan(fetches, landed["landed_md5"] if landed else None)
    file_plan.write.mode("overwrite").parquet(f"{work_dir}/file_plan")
    doc_plan.write.mode("overwrite").parquet(f"{work_dir}/document_plan")
    file_plan = spark.read.parquet(f"{work_dir}/file_plan")
    doc_plan = spark.read.parquet(f"{work_dir}/document_plan")

    listing_failures = failed_listings(pages).select(
        F.col("page_url").alias("target_path"),
        F.lit(FAILED).alias("status"),
        F.lit("listing fetch failed").alias("error"),
    )
    results = (
        apply_plan(file_plan, remote, root)
        .unionByName(apply_payload(doc_plan, root))
        .unionByName(listing_failures)
    )
    results.write.mode("overwrite").parquet(f"{work_dir}/results")
    return sync_summary(spark.read.parquet(f"{work_dir}/results"))


def landing_freshness(manifest: DataFrame, remote: DataFrame, landed: DataFrame) -> DataFrame:
    """How current each listed file's landed copy is.

    ``target_path, remote_modified, landed_modified, lag_seconds, stale``
    per manifest row: the source's last-modified time, the landed copy's
    time, how many seconds the source is ahead (null when either is
    unknown), and ``stale`` when the source changed after the copy landed or
    no copy exists although the source is readable.
    """
    r = remote.select(
        F.col("file_url").alias("source_url"),
        F.col("last_modified").alias("remote_modified"),
        F.col("http_status").alias("_remote_status"),
    )
    l = landed.select(F.col("path").alias("target_path"), F.col("modified_at").alias("landed_modified"))
    joined = manifest.join(r, on="source_url", how="left").join(l, on="target_path", how="left")
    lag = F.unix_micros("remote_modified") - F.unix_micros("landed_modified")
    stale = F.when(
        _readable(F.col("_remote_status")),
        F.col("landed_modified").isNull() | F.coalesce(F.col("remote_modified") > F.col("landed_modified"), F.lit(False)),
    ).otherwise(F.lit(False))
    return joined.select(
        "target_path",
        "remote_modified",
        "landed_modified",
        (lag / F.lit(1_000_000)).alias("lag_seconds"),
        stale.alias("stale"),
    )
