"""Crawl planning jobs based on the taxonomy, logged hit counts and the offer index."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import csv_files, offers, search_tree, splitting, taxonomy
from forecourt.operators.records import known_ids
from forecourt.session import materialise
from forecourt.settings import DEFAULT_SHEET, DEFAULT_SITE, Sheet, SiteConfig
from forecourt.sources import outputs
from forecourt.sources.csv_parts import read_csv_files
from forecourt.sources.storage import output_folder
from forecourt.sources.tables import read_for_parsing, read_table


def crawl_plan(
    spark: SparkSession, data_dir: str, sheet: Sheet = DEFAULT_SHEET
) -> DataFrame:
    """List the makes and models to crawl, in order, each with its last registration year."""
    return taxonomy.with_crawl_order(_read_wanted_models(spark, data_dir, sheet))


def taxonomy_rejects(
    spark: SparkSession, data_dir: str, sheet: Sheet = DEFAULT_SHEET
) -> DataFrame:
    """List the taxonomy rows that request a crawl but are ignored, so they can be corrected."""
    return taxonomy.rejected_rows(read_table(spark, data_dir, "taxonomy"), sheet)


def make_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per make, which models are excluded, fully included or included up to a year."""
    return taxonomy.settings_by_make(read_table(spark, data_dir, "taxonomy"))


def search_frontier(
    spark: SparkSession,
    data_dir: str,
    site: SiteConfig = DEFAULT_SITE,
    sheet: Sheet = DEFAULT_SHEET,
) -> DataFrame:
    """Enumerate all possible searches at the finest facet granularity, as a fetcher work list."""
    return taxonomy.enumerate_facet_searches(
        _read_wanted_models(spark, data_dir, sheet), site
    )


def search_plan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    site: SiteConfig = DEFAULT_SITE,
    sheet: Sheet = DEFAULT_SHEET,
) -> DataFrame:
    """Plan each run's searches from the logged hit counts. Writes `overflow`."""
    out_dir = output_folder(spark, out_dir, "search_plan")
    search_pages = read_for_parsing(spark, data_dir, "search_pages")
    models = _read_wanted_models(spark, data_dir, sheet)
    planned_searches = materialise(
        search_tree.plan_searches(models, search_pages, site)
    )
    outputs.overwrite_csv(
        search_tree.overflow_report(planned_searches), f"{out_dir}/overflow"
    )
    return planned_searches.drop(*taxonomy.MODEL_KEYS)


def overflow_replay(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    site: SiteConfig = DEFAULT_SITE,
    overflow: str | None = None,
    count_records: bool = False,
) -> DataFrame:
    """Rebuild the URL of every search in earlier overflow reports. Writes `quarantine`.

    Reads the CSV reports at `overflow` (e.g. from a load), or the `overflow_files` table by
    default. `count_records` adds `n_records`, the number of report records per search.
    """
    out_dir = output_folder(spark, out_dir, "overflow_replay")
    if overflow:
        files = read_csv_files(spark, overflow)
    else:
        files = read_table(spark, data_dir, "overflow_files")
    records = csv_files.parse_overflow_records(files)
    invalid_records = records.filter("NOT is_valid").select(
        *csv_files.RECORD_POSITION_COLUMNS, "csv_record"
    )
    outputs.overwrite_table(invalid_records, f"{out_dir}/quarantine")
    searches = csv_files.get_searches_to_replay(records, site)
    return searches if count_records else searches.drop("n_records")


def overflow_report_replay(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    overflow: str | None = None,
    site: SiteConfig = DEFAULT_SITE,
    sheet: Sheet = DEFAULT_SHEET,
) -> DataFrame:
    """Overwrite the report of searches still too large after splitting, then replay it."""
    out_dir = output_folder(spark, out_dir, "overflow_report_replay")
    overflow = overflow or f"{out_dir}/overflow"
    search_pages = read_for_parsing(spark, data_dir, "search_pages")
    models = _read_wanted_models(spark, data_dir, sheet)
    planned_searches = search_tree.plan_searches(models, search_pages, site)
    outputs.overwrite_csv(search_tree.overflow_report(planned_searches), overflow)
    searches = overflow_replay(
        spark, data_dir, out_dir, site, overflow, count_records=True
    )
    return searches.drop("n_files", "last_reported").withColumnRenamed(
        "n_records", "n_runs"
    )


def adaptive_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    site: SiteConfig = DEFAULT_SITE,
    sheet: Sheet = DEFAULT_SHEET,
) -> DataFrame:
    """Plan searches from the offer index, without probe requests. Writes `overflow`.

    The thresholds are `site.hit_limit` and `site.skip_above`.
    """
    out_dir = output_folder(spark, out_dir, "adaptive_split")
    planned_searches = materialise(_plan_facet_searches(spark, data_dir, site, sheet))
    outputs.overwrite_csv(
        search_tree.overflow_report(planned_searches), f"{out_dir}/overflow"
    )
    return planned_searches.drop("make_slug", "model_slug")


def split_coverage_gaps(
    spark: SparkSession,
    data_dir: str,
    site: SiteConfig = DEFAULT_SITE,
    sheet: Sheet = DEFAULT_SHEET,
) -> DataFrame:
    """Count, by model and cause, the wanted offers not covered by the split searches."""
    models = _read_wanted_models(spark, data_dir, sheet)
    return splitting.compute_coverage(
        read_table(spark, data_dir, "offers"), models, site
    )


def balanced_crawl_shards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_shards: int = 16,
    site: SiteConfig = DEFAULT_SITE,
    sheet: Sheet = DEFAULT_SHEET,
) -> DataFrame:
    """Balance the planned searches across fetchers. Writes `work_lists`, partitioned by shard."""
    out_dir = output_folder(spark, out_dir, "balanced_crawl_shards")
    shards = splitting.assign_shards(
        _plan_facet_searches(spark, data_dir, site, sheet), n_shards, site
    )
    outputs.overwrite_csv(shards, f"{out_dir}/work_lists", folder_by="shard")
    return shards


def price_bands(
    spark: SparkSession,
    data_dir: str,
    first_step: int = 500,
    first_limit: int = 50_000,
    last_limit: int = 400_000,
    site: SiteConfig = DEFAULT_SITE,
) -> DataFrame:
    """Bucket all offers into price bands and flag the bands that exceed the hit limit."""
    offer_index = read_table(spark, data_dir, "offers")
    return splitting.count_offers_by_price_band(
        offer_index, first_step, first_limit, last_limit, site=site
    )


def price_range_bisection(
    spark: SparkSession, data_dir: str, site: SiteConfig = DEFAULT_SITE
) -> DataFrame:
    """Plan searches by bisecting price ranges, which also covers offers that facet splits miss."""
    return splitting.bisect_price_ranges(read_table(spark, data_dir, "offers"), site)


def crawl_recall(
    spark: SparkSession,
    data_dir: str,
    listed_before: str = "2024-03-01",
    site: SiteConfig = DEFAULT_SITE,
    sheet: Sheet = DEFAULT_SHEET,
) -> DataFrame:
    """Compute the share of each wanted model's offers that are in the warehouse."""
    existing_ids = known_ids(read_table(spark, data_dir, "listings"))
    models = _read_wanted_models(spark, data_dir, sheet)
    offer_index = read_table(spark, data_dir, "offers")
    return offers.recall_by_model(
        offer_index, models, existing_ids, listed_before, site
    )


def taxonomy_gaps(
    spark: SparkSession,
    data_dir: str,
    site: SiteConfig = DEFAULT_SITE,
    sheet: Sheet = DEFAULT_SHEET,
) -> DataFrame:
    """Find models on offer that are missing from the taxonomy, and wanted models with no offers."""
    listed = taxonomy.listed_models(read_table(spark, data_dir, "taxonomy"))
    wanted = _read_wanted_models(spark, data_dir, sheet)
    return offers.find_taxonomy_gaps(
        read_table(spark, data_dir, "offers"), listed, wanted, site
    )


def model_name_suggestions(
    spark: SparkSession, data_dir: str, max_distance: int = 2
) -> DataFrame:
    """Suggest the closest taxonomy model for each unmatched model name on the site."""
    listed = taxonomy.listed_models(read_table(spark, data_dir, "taxonomy"))
    return offers.find_closest_listed_models(
        read_table(spark, data_dir, "offers"), listed, max_distance
    )


def _read_wanted_models(spark: SparkSession, data_dir: str, sheet: Sheet) -> DataFrame:
    return taxonomy.wanted_models(read_table(spark, data_dir, "taxonomy"), sheet)


def _plan_facet_searches(
    spark: SparkSession, data_dir: str, site: SiteConfig, sheet: Sheet
) -> DataFrame:
    models = _read_wanted_models(spark, data_dir, sheet)
    return splitting.plan_facet_searches(
        read_table(spark, data_dir, "offers"), models, site
    )
