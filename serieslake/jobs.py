"""Jobs: each dataset of the lake computed from a folder of source tables.

Every job takes ``(spark, source_dir)``, where ``source_dir`` holds the
landed source tables as Parquet (``observations``, ``series_catalog``,
``sector_codes``, ``measure_codes``, ``population_fetches``,
``listing_pages``, ``remote_files``, ``landed_files``), and returns a
DataFrame.  Jobs whose result is a lake table store it (raw, clean and
analytical tables go to the ``serieslake`` database) and return the stored
table.  Parameters of the standard reports are module constants.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serieslake.functions.text import parse_int, trim_spaces
from serieslake.operators import hierarchy, sketches
from serieslake.operators.moves import move_to_keys
from serieslake.operators.regression import linear_fit
from serieslake.plans import (
    analytics,
    archive,
    clean,
    crosswalk,
    dynamics,
    feed_interface,
    file_schemas,
    population,
    quality_reports,
    raw,
    revisions,
    sql_reports,
    survey_files,
    sync,
    withdrawals,
)
from serieslake.sources.files import write_files
from serieslake.sources.json_document import POPULATION_RECORD, records_from_document
from serieslake.sources.tables import ensure_database, read_source, read_table, scratch_path, store_table

# Inclusive year range of the population statistics.
POPULATION_YEARS = (2013, 2018)
# The headline series and the quarter shown beside population.
HEADLINE_SERIES = "PRS7700011000000"
FIRST_QUARTER = "Q01"
# How many best years per series the ranking report keeps.
TOP_YEARS = 3
# Years the population gaps are filled for.
TREND_YEARS = (2013, 2026)
# Share of all clean rows from which a series is reported as a heavy hitter.
HEAVY_HITTER_SHARE = 0.01
# Relative difference up to which an annual figure agrees with its quarters.
ANNUAL_TOLERANCE = 0.005
# Year whose mean is 100 in rebased index series.
INDEX_BASE_YEAR = 2017
# Years whose changes are compared between series, and the least correlation of a pair.
PROFILE_YEARS = (2005, 2017)
ALIKE_CORRELATION = 0.9

# A data file whose landings from a certain time on are faulty.
FAULTY_FILE = "pr/pr.data.0.Current"
FAULTY_SINCE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

COMMENTS = {
    "raw_observations": "Observation rows of every landed data file, as published.",
    "raw_series": "Series metadata file as published, columns sanitised.",
    "raw_sector": "Sector code lookup as published.",
    "raw_measure": "Measure code lookup as published.",
    "raw_population": "Records of the landed population document.",
    "clean_observations": "Observations with trimmed ids, typed year and value, hard rules applied.",
    "clean_series": "Series metadata with trimmed text, rows without an id dropped.",
    "clean_sector": "Sector code to label.",
    "clean_measure": "Measure code to label.",
    "clean_population": "Population by nation and year, typed, rows without year or population dropped.",
    "range_stats": "Mean and sample standard deviation of population over a year range.",
    "best_year_per_series": "Best year per series by quarterly total, with readable labels.",
    "series_with_annual": "First-quarter values of the headline series beside that year's population.",
    "range_stats_sql": "Population range statistics, computed in SQL.",
    "best_year_per_series_sql": "Best year per series with labels, computed in SQL.",
    "series_with_annual_sql": "Headline series first quarters beside population, computed in SQL.",
    "quarantine_observations": "Raw observation rows that break a hard rule, with the rules broken.",
    "current_observations": "Latest landed value per series, year and period.",
    "raw_file_quarantine": "Landed files whose header matches no expected schema version.",
    "survey_file_quarantine": "Versions of surveys' files whose header can't be read, with the reason.",
    "survey_raw_observations": "Lines of every survey's latest good data file.",
    "survey_raw_series": "Series ids and codes of every survey's latest good metadata file.",
    "survey_raw_sector": "Sector codes and labels of every survey, as landed.",
    "survey_raw_measure": "Measure codes and labels of every survey, as landed.",
    "survey_observations": "Clean observations of every survey, from its landed data file.",
    "survey_series": "Trimmed series metadata of every survey.",
    "survey_sector": "Sector code to label of every survey.",
    "survey_measure": "Measure code to label of every survey.",
    "survey_best_year": "Best year of every survey's series, with labels of that survey.",
    "series_lookup": "Clean series metadata, stored for lookups by name.",
}


# ---------------------------------------------------------------- inputs

def source_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "observations")


def n_observations(spark: SparkSession, source_dir: str) -> int:
    """Number of landed observation rows, which Parquet knows without reading them."""
    return source_observations(spark, source_dir).count()


def clean_observation_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean.clean_observations(source_observations(spark, source_dir))


def clean_series_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean.clean_series(read_source(spark, source_dir, "series_catalog"))


def clean_sector_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean.clean_sector(read_source(spark, source_dir, "sector_codes"))


def clean_measure_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean.clean_measure(read_source(spark, source_dir, "measure_codes"))


def raw_population_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return raw.raw_population_records(read_source(spark, source_dir, "population_fetches"))


def clean_population_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean.clean_population(raw_population_rows(spark, source_dir))


def annual_total_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.annual_totals(clean_observation_rows(spark, source_dir))


# ---------------------------------------------------------------- raw layer

def raw_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lands observation rows as TSV (one folder per landing) and reads them back."""
    path = scratch_path(spark, "landing-observations")
    header = raw.land_observations(source_observations(spark, source_dir), path)
    df = raw.read_observation_files(spark, path, header)
    return store_table(df, "raw_observations", COMMENTS["raw_observations"])


def _raw_lookup(spark: SparkSession, source_dir: str, table: str, name: str) -> DataFrame:
    path = scratch_path(spark, f"landing-{table}")
    raw.land_table(read_source(spark, source_dir, table), path)
    return store_table(raw.read_table_file(spark, path), name, COMMENTS[name])


def raw_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lands the series metadata as TSV and reads it back."""
    return _raw_lookup(spark, source_dir, "series_catalog", "raw_series")


def raw_sector(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lands the sector lookup as TSV and reads it back."""
    return _raw_lookup(spark, source_dir, "sector_codes", "raw_sector")


def raw_measure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lands the measure lookup as TSV and reads it back."""
    return _raw_lookup(spark, source_dir, "measure_codes", "raw_measure")


def raw_population(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records of the latest successful population payload."""
    return store_table(raw_population_rows(spark, source_dir), "raw_population", COMMENTS["raw_population"])


# ---------------------------------------------------------------- clean layer

def clean_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    return store_table(clean_observation_rows(spark, source_dir), "clean_observations", COMMENTS["clean_observations"])


def clean_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return store_table(clean_series_rows(spark, source_dir), "clean_series", COMMENTS["clean_series"])


def clean_sector(spark: SparkSession, source_dir: str) -> DataFrame:
    return store_table(clean_sector_rows(spark, source_dir), "clean_sector", COMMENTS["clean_sector"])


def clean_measure(spark: SparkSession, source_dir: str) -> DataFrame:
    return store_table(clean_measure_rows(spark, source_dir), "clean_measure", COMMENTS["clean_measure"])


def clean_population(spark: SparkSession, source_dir: str) -> DataFrame:
    return store_table(clean_population_rows(spark, source_dir), "clean_population", COMMENTS["clean_population"])


# ---------------------------------------------------------------- analytical layer

def range_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Population mean and sample deviation over 2013-2018, stored."""
    df = analytics.range_stats(clean_population_rows(spark, source_dir), *POPULATION_YEARS)
    return store_table(df, "range_stats", COMMENTS["range_stats"])


def best_year_per_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Best year per series with sector and measure labels, stored."""
    df = analytics.best_year_per_series(
        clean_observation_rows(spark, source_dir),
        clean_series_rows(spark, source_dir),
        clean_sector_rows(spark, source_dir),
        clean_measure_rows(spark, source_dir),
    )
    return store_table(df, "best_year_per_series", COMMENTS["best_year_per_series"])


def series_with_annual(spark: SparkSession, source_dir: str) -> DataFrame:
    """The headline series' first quarters beside population, stored."""
    df = analytics.series_with_annual(
        clean_observation_rows(spark, source_dir),
        clean_population_rows(spark, source_dir),
        HEADLINE_SERIES,
        FIRST_QUARTER,
    )
    return store_table(df, "series_with_annual", COMMENTS["series_with_annual"])


def series_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.series_labels(
        clean_series_rows(spark, source_dir),
        clean_sector_rows(spark, source_dir),
        clean_measure_rows(spark, source_dir),
    )


def annual_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return annual_total_rows(spark, source_dir)


def top_years_per_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.top_years_per_series(annual_total_rows(spark, source_dir), TOP_YEARS)


def all_series_q1_with_annual(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.series_with_annual(
        clean_observation_rows(spark, source_dir),
        clean_population_rows(spark, source_dir),
        None,
        FIRST_QUARTER,
    )


def series_per_capita(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.series_per_capita(
        annual_total_rows(spark, source_dir), clean_population_rows(spark, source_dir)
    )


def sector_year_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.sector_year_totals(
        annual_total_rows(spark, source_dir), clean_series_rows(spark, source_dir)
    )


def best_year_by_sector(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.best_year_by_sector(sector_year_totals(spark, source_dir))


def series_range_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.series_range_stats(annual_total_rows(spark, source_dir), *POPULATION_YEARS)


def partial_years(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.partial_years(clean_observation_rows(spark, source_dir))


def population_stats_by_nation(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.population_stats_by_nation(clean_population_rows(spark, source_dir), *POPULATION_YEARS)


# ---------------------------------------------------------------- SQL versions

def range_stats_sql(spark: SparkSession, source_dir: str) -> DataFrame:
    """Population range statistics in SQL over views, stored."""
    df = sql_reports.range_stats_sql(clean_population_rows(spark, source_dir), *POPULATION_YEARS)
    return store_table(df, "range_stats_sql", COMMENTS["range_stats_sql"])


def best_year_per_series_sql(spark: SparkSession, source_dir: str) -> DataFrame:
    """Best year per series with labels in SQL over views, stored."""
    df = sql_reports.best_year_per_series_sql(
        clean_observation_rows(spark, source_dir),
        clean_series_rows(spark, source_dir),
        clean_sector_rows(spark, source_dir),
        clean_measure_rows(spark, source_dir),
    )
    return store_table(df, "best_year_per_series_sql", COMMENTS["best_year_per_series_sql"])


def series_with_annual_sql(spark: SparkSession, source_dir: str) -> DataFrame:
    """The headline series' first quarters beside population in SQL, stored."""
    df = sql_reports.series_with_annual_sql(
        clean_observation_rows(spark, source_dir),
        clean_population_rows(spark, source_dir),
        HEADLINE_SERIES,
        FIRST_QUARTER,
    )
    return store_table(df, "series_with_annual_sql", COMMENTS["series_with_annual_sql"])


# ---------------------------------------------------------------- quality reports

def quality_rule_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows failing each observation rule, hard and soft."""
    return quality_reports.quality_rule_counts(source_observations(spark, source_dir))


def quarantine_bad_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores the quarantine and the clean table from one parse; returns the quarantine."""
    kept, quarantined = quality_reports.quarantine_observations(source_observations(spark, source_dir))
    stored = store_table(quarantined, "quarantine_observations", COMMENTS["quarantine_observations"])
    store_table(kept, "clean_observations", COMMENTS["clean_observations"])
    return stored


def orphan_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality_reports.orphan_observations(
        clean_observation_rows(spark, source_dir), clean_series_rows(spark, source_dir)
    )


def unlabeled_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality_reports.unlabeled_series(
        clean_series_rows(spark, source_dir),
        clean_sector_rows(spark, source_dir),
        clean_measure_rows(spark, source_dir),
    )


def duplicate_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality_reports.duplicate_observations(
        source_observations(spark, source_dir), n_observations(spark, source_dir)
    )


def series_span_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality_reports.series_span_check(
        clean_series_rows(spark, source_dir), clean_observation_rows(spark, source_dir)
    )


def landing_batch_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality_reports.landing_batch_stats(source_observations(spark, source_dir))


# ---------------------------------------------------------------- population feed

def population_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return population.population_history(read_source(spark, source_dir, "population_fetches"))


def population_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return population.population_revisions(population_history(spark, source_dir))


def validate_population_payload(spark: SparkSession, source_dir: str) -> DataFrame:
    return population.validate_population_payload(read_source(spark, source_dir, "population_fetches"))


def population_schema_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    return population.population_schema_drift(read_source(spark, source_dir, "population_fetches"))


def population_trend_fill(spark: SparkSession, source_dir: str) -> DataFrame:
    return population.population_trend_fill(clean_population_rows(spark, source_dir), *TREND_YEARS)


def series_trend_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares trend of each series' yearly totals (NaN totals left out)."""
    totals = annual_total_rows(spark, source_dir).filter(~F.isnan("total_value"))
    totals = move_to_keys(totals, ["series_id"], n_observations(spark, source_dir))
    fit = linear_fit(totals, ["series_id"], "year", "total_value")
    # A series has one total a year, so there is a slope if there are two totals; counting distinct years would need memory for each.
    return fit.filter(F.col("n_points") >= 2).select(
        "series_id", F.col("n_points").alias("n_years"), "slope", "intercept"
    )


# ---------------------------------------------------------------- current values and revisions

def landed_clean_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return revisions.landed_clean_rows(source_observations(spark, source_dir))


def upsert_current_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Builds the current-values table of all but the newest landing, then merges that one.

    The table is registered as ``serieslake.current_observations``; later
    landings are merged into it the same way, rewriting only their years.
    """
    ensure_database(spark)
    path = scratch_path(spark, "current-observations")
    rows = landed_clean_rows(spark, source_dir)
    newest = F.lit(source_observations(spark, source_dir).agg(F.max("landed_at")).first()[0])
    revisions.merge_into_table(rows.filter(F.col("landed_at") < newest), path, scratch_path(spark, "current-staging"))
    merged = revisions.merge_into_table(
        rows.filter(F.col("landed_at") == newest), path, scratch_path(spark, "current-staging")
    )
    name = "serieslake.current_observations"
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.sql(f"REFRESH TABLE {name}")
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
    spark.sql(f"MSCK REPAIR TABLE {name}")
    spark.sql(f"COMMENT ON TABLE {name} IS '{COMMENTS['current_observations']}'")
    return merged.select(*revisions.CURRENT_COLUMNS)


def withdraw_landings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores observations, current values and best years, then takes a file's faulty landings back."""
    labels = [rows(spark, source_dir) for rows in (clean_series_rows, clean_sector_rows, clean_measure_rows)]
    rows = clean.clean_observations(source_observations(spark, source_dir), keep=["source_file", "landed_at"])
    withdrawals.build_tables(rows, *labels)
    return withdrawals.withdraw(spark, FAULTY_FILE, FAULTY_SINCE, *labels)


def observation_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return revisions.observation_revisions(landed_clean_rows(spark, source_dir), n_observations(spark, source_dir))


def current_best_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Best year per series over current values only, with labels."""
    current = revisions.current_observations(landed_clean_rows(spark, source_dir))
    return analytics.best_year_per_series(
        current,
        clean_series_rows(spark, source_dir),
        clean_sector_rows(spark, source_dir),
        clean_measure_rows(spark, source_dir),
    )


# ---------------------------------------------------------------- listings and sync plans

def extract_links(spark: SparkSession, source_dir: str) -> DataFrame:
    return sync.extract_links(read_source(spark, source_dir, "listing_pages"))


def listing_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return sync.listing_items(extract_links(spark, source_dir))


def build_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    return sync.build_manifest(read_source(spark, source_dir, "listing_pages"))


def plan_sync_by_size(spark: SparkSession, source_dir: str) -> DataFrame:
    return sync.plan_by_size(
        build_manifest(spark, source_dir),
        read_source(spark, source_dir, "remote_files"),
        read_source(spark, source_dir, "landed_files"),
    )


def plan_sync_by_hash(spark: SparkSession, source_dir: str) -> DataFrame:
    return sync.plan_by_hash(
        build_manifest(spark, source_dir),
        read_source(spark, source_dir, "remote_files"),
        read_source(spark, source_dir, "landed_files"),
    ).drop("source_url")


def landed_only_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return sync.landed_only_files(read_source(spark, source_dir, "landed_files"), build_manifest(spark, source_dir))


def listing_snapshot_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    return sync.listing_snapshot_diff(read_source(spark, source_dir, "listing_pages"))


def payload_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """The digest policy replayed over every population response."""
    landed = read_source(spark, source_dir, "landed_files")
    initial = (
        landed.filter(F.col("path") == sync.POPULATION_DOCUMENT)
        .select(F.md5("content").alias("md5"))
        .first()
    )
    return sync.payload_change_log(
        read_source(spark, source_dir, "population_fetches"), initial["md5"] if initial else None
    )


# ---------------------------------------------------------------- approximate reports

def approx_distinct_series_per_sector(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated number of distinct series with clean data per sector."""
    observed = clean_observation_rows(spark, source_dir).select("series_id").distinct()
    series = clean_series_rows(spark, source_dir).select("series_id", "sector_code")
    with_data = series.join(observed, on="series_id", how="left_semi")
    return sketches.approx_distinct(with_data, ["sector_code"], "series_id", "approx_series")


def approx_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of each series' clean values."""
    values = clean_observation_rows(spark, source_dir).filter(~F.isnan("value"))
    return sketches.approx_quantiles(values, ["series_id"], "value", [0.5, 0.9], ["p50", "p90"])


def heavy_hitter_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Series holding at least 1% of all clean observation rows."""
    return sketches.heavy_hitters(clean_observation_rows(spark, source_dir), "series_id", HEAVY_HITTER_SHARE)


# ---------------------------------------------------------------- sector hierarchy

def sector_hierarchy_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sector rows with trimmed code, label and integer level and order."""
    raw_rows = read_source(spark, source_dir, "sector_codes")
    cols = raw_rows.columns
    return raw_rows.select(
        trim_spaces(F.col(cols[0])).alias("sector_code"),
        trim_spaces(F.col(cols[1])).alias("sector_name"),
        parse_int(F.col("display_level")).alias("display_level"),
        parse_int(F.col("sort_sequence")).alias("sort_sequence"),
    )


def sector_hierarchy_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parent link, root-to-sector code path and depth of every sector row."""
    rows = sector_hierarchy_rows(spark, source_dir)
    links = hierarchy.parent_links(rows, "sort_sequence", "display_level")
    depth = rows.select(F.count_distinct("display_level")).first()[0]
    paths = hierarchy.root_paths(links, "sort_sequence", "sector_code", max(depth, 1))
    parents = rows.select(F.col("sort_sequence").alias("parent_order"), F.col("sector_code").alias("parent_code"))
    return paths.join(parents, on="parent_order", how="left").select(
        "sort_sequence", "sector_code", "sector_name", "parent_code", "path", "depth"
    )


def sector_rollup_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarterly totals per sector and year, each including all sectors below it."""
    pairs = hierarchy.descendants_or_self(sector_hierarchy_paths(spark, source_dir))
    totals = sector_year_totals(spark, source_dir).withColumnRenamed("sector_code", "code")
    return (
        pairs.join(totals, on="code", how="inner")
        .groupBy(F.col("ancestor_code").alias("sector_code"), "year")
        .agg(F.sum("total_value").alias("rollup_total"), F.count_distinct("code").alias("n_codes"))
    )


# ---------------------------------------------------------------- interface and schema checks

def feed_interface_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every feed request and response checked against the feed's interface."""
    return feed_interface.validate_against_interface(read_source(spark, source_dir, "population_fetches"))


def raw_schema_drift_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Header drift of every landed tabular file; drifting files are stored in quarantine."""
    drift = file_schemas.header_drift(read_source(spark, source_dir, "landed_files"))
    work = scratch_path(spark, "header-drift")
    drift.write.parquet(work)
    drift = spark.read.parquet(work)
    store_table(file_schemas.quarantine_drifted(drift), "raw_file_quarantine", COMMENTS["raw_file_quarantine"])
    return drift


# ---------------------------------------------------------------- building blocks on the source tables

def scan_tsv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observation files landed as TSV and read back with stripped, sanitised names."""
    path = scratch_path(spark, "landing-observations")
    header = raw.land_observations(source_observations(spark, source_dir), path)
    return raw.read_observation_files(spark, path, header)


def scan_json_document(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every successful feed body landed as a JSON document file and read back.

    One file per response; each is parsed whole (multi-line) and its ``data``
    array flattened, with the file it came from.
    """
    fetches = read_source(spark, source_dir, "population_fetches").filter(
        (F.col("http_status") == 200) & F.col("body").isNotNull()
    )
    root = scratch_path(spark, "landing-documents")
    docs = fetches.select(
        F.format_string("population/%d.json", "fetch_id").alias("target_path"),
        F.encode("body", "UTF-8").alias("content"),
    )
    failed = write_files(docs, root).filter(~F.col("written")).count()
    if failed:
        raise OSError(f"{failed} documents could not be landed")
    return records_from_document(spark, f"{root}/population", POPULATION_RECORD)


def scan_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean series metadata stored as a table and read back by its name."""
    store_table(clean_series_rows(spark, source_dir), "series_lookup", COMMENTS["series_lookup"])
    return read_table(spark, "series_lookup")


def filter_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean population records of 2013 to 2018, both ends included."""
    return clean_population_rows(spark, source_dir).filter(F.col("year").between(*POPULATION_YEARS))


def filter_in(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean observation rows of the four quarters (exact, case-sensitive codes)."""
    return clean_observation_rows(spark, source_dir).filter(F.col("period").isin(clean.QUARTERS))


def filter_equals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean first-quarter rows of the headline series."""
    obs = clean_observation_rows(spark, source_dir)
    return obs.filter((F.col("series_id") == HEADLINE_SERIES) & (F.col("period") == FIRST_QUARTER))


def rank_in_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every year of every series ranked by quarterly total (NaN first, earlier year on ties)."""
    from serieslake.operators.ranking import rank_in_group as ranked

    totals = annual_total_rows(spark, source_dir).select("series_id", "year", "total_value")
    return ranked(totals, ["series_id"], "total_value", "year").select("series_id", "rank", "year", "total_value")


def population_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean population of all clean records (one row)."""
    return clean_population_rows(spark, source_dir).agg(F.avg("population").alias("mean_population"))


def population_stddev(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sample standard deviation of population over all clean records (one row)."""
    return clean_population_rows(spark, source_dir).agg(F.stddev_samp("population").alias("stddev_population"))


def typed_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw observation row with its trimmed text and parsed year and value.

    Rows are not filtered: malformed cells are null here.
    """
    return clean.parse_observations(source_observations(spark, source_dir), keep=["source_file", "landed_at"])


def annual_quarter_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Annual figures (Q05) against the mean of their quarters, on current values."""
    current = revisions.current_observations(landed_clean_rows(spark, source_dir))
    return analytics.annual_quarter_consistency(current, ANNUAL_TOLERANCE)


def series_growth_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-over-year change of every quarterly value, on current values."""
    current = revisions.current_observations(landed_clean_rows(spark, source_dir))
    return analytics.year_over_year_growth(current)


def landing_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per listed file, the source's last change against the landed copy's time."""
    return sync.landing_freshness(
        build_manifest(spark, source_dir),
        read_source(spark, source_dir, "remote_files"),
        read_source(spark, source_dir, "landed_files"),
    )


def _current_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return revisions.current_observations(landed_clean_rows(spark, source_dir))


def best_year_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """When each series' best year changed as files landed."""
    return revisions.best_year_history(landed_clean_rows(spark, source_dir))


def series_population_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlation of each series' first-quarter values with population."""
    return analytics.series_population_correlation(
        _current_rows(spark, source_dir), clean_population_rows(spark, source_dir), FIRST_QUARTER
    )


def rebased_index_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current quarterly values of all index series on one base year."""
    return analytics.rebased_index_series(
        _current_rows(spark, source_dir), clean_series_rows(spark, source_dir), INDEX_BASE_YEAR
    )


# ---------------------------------------------------------------- how series move

def current_annual_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = landed_clean_rows(spark, source_dir)
    return revisions.current_annual_totals(move_to_keys(rows, ["series_id", "year"], n_observations(spark, source_dir)))


def totals_at_every_level(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current quarterly totals by sector, measure and year, at all eight levels."""
    # A series' years stay together for the join with its codes and for the levels without a year.
    totals = move_to_keys(current_annual_totals(spark, source_dir), ["series_id"], n_observations(spark, source_dir))
    return analytics.totals_at_every_level(totals, clean_series_rows(spark, source_dir))


def population_known_at_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed value with the population figure known at that time."""
    rows = clean.clean_observations(source_observations(spark, source_dir), keep=["source_file", "landed_at"])
    columns = ["series_id", "year", "period", "value", "source_file", "landed_at"]
    return population.population_known_at_landing(rows.select(*columns), population_history(spark, source_dir))


def value_population_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """When each first-quarter value and each population figure of its year stood side by side."""
    return population.value_population_periods(
        landed_clean_rows(spark, source_dir), population_history(spark, source_dir), FIRST_QUARTER
    )


def seasonal_adjustment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trend, season and rest of every quarterly value published unadjusted."""
    return dynamics.seasonal_adjustment(_current_rows(spark, source_dir), clean_series_rows(spark, source_dir))


def forecast_next_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every series' next four quarters, and the same forecast of its last full year as a test."""
    return dynamics.forecast_next_year(_current_rows(spark, source_dir))


def trend_breaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of years in which each series grew at its own steady rate."""
    return dynamics.trend_breaks(current_annual_totals(spark, source_dir))


def series_moving_alike(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of series whose yearly changes are closely correlated."""
    profiles = dynamics.yearly_profiles(current_annual_totals(spark, source_dir), *PROFILE_YEARS)
    stored = scratch_path(spark, "profiles")
    profiles.write.parquet(stored)
    return dynamics.moving_alike(spark.read.parquet(stored), PROFILE_YEARS[1] - PROFILE_YEARS[0], ALIKE_CORRELATION)


# ---------------------------------------------------------------- many surveys, from their landed files

def _stored(df: DataFrame, name: str) -> DataFrame:
    return store_table(df, name, COMMENTS[name])


def _readable_survey_files(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """All landed survey files and the versions to read; stores the quarantine."""
    files = read_source(spark, source_dir, "survey_files")
    checked = scratch_path(spark, "survey-file-versions")
    survey_files.file_versions(files).write.parquet(checked)
    versions = spark.read.parquet(checked)
    _stored(versions.filter(F.col("reason").isNotNull()), "survey_file_quarantine")
    return files, survey_files.latest_good(versions)


def observations_from_landed_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean observations of every survey, from the latest good version of its data file."""
    raw_rows = survey_files.raw_observations(*_readable_survey_files(spark, source_dir))
    return _stored(survey_files.observations(raw_rows), "survey_observations")


def best_year_from_landed_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw, clean and analytical tables of every survey, ending in its series' best years."""
    files, latest = _readable_survey_files(spark, source_dir)
    observations = _stored(survey_files.raw_observations(files, latest), "survey_raw_observations")
    series = _stored(survey_files.raw_series(files, latest), "survey_raw_series")
    sector = _stored(survey_files.raw_lookup(files, latest, "sector"), "survey_raw_sector")
    measure = _stored(survey_files.raw_lookup(files, latest, "measure"), "survey_raw_measure")
    best = survey_files.best_year_per_series(
        _stored(survey_files.observations(observations), "survey_observations"),
        _stored(survey_files.series(series), "survey_series"),
        _stored(survey_files.lookup(sector), "survey_sector"),
        _stored(survey_files.lookup(measure), "survey_measure"),
    )
    return _stored(best, "survey_best_year")


def sector_crosswalk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sector labels of all surveys, grouped by meaning."""
    labels = survey_files.lookup(survey_files.raw_lookup(*_readable_survey_files(spark, source_dir), "sector"))
    return crosswalk.label_crosswalk(labels).withColumnsRenamed({"code": "sector_code", "label": "sector_name"})


def deduplicated_file_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archives every landed version of the surveys' files and restores it as a check.

    Returns what each version added to the archive.
    """
    files, path = read_source(spark, source_dir, "survey_files"), scratch_path(spark, "file-archive")
    report = archive.archive_versions(files, path)
    damaged = [row.file_id for row in archive.damaged_versions(files, path).take(5)]
    if damaged:
        raise RuntimeError(f"the archive at {path} doesn't give back versions such as {damaged}")
    return report
