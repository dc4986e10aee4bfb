"""Jobs that load new warehouse records from a crawl's fetch log."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, when, zeroifnull

from forecourt.functions.addresses import is_feed
from forecourt.operators.links import (
    EARLIEST_CARD_ORDER,
    build_failure_report,
    get_first_card_per_link,
)
from forecourt.operators.merge import merge_records, with_detail_pages
from forecourt.operators.records import to_records, flag_known, known_ids
from forecourt.operators.search_tree import (
    overflow_report,
    plan_searches,
    probed_models,
)
from forecourt.operators.skew import top_n_per_key, repartition_for_parallelism
from forecourt.operators.taxonomy import MODEL_KEYS, wanted_models
from forecourt.operators.walks import prefilter_result_pages, walk_searches
from forecourt.schema import CARD_COLUMNS, RECORD_COLUMNS
from forecourt.session import (
    materialise,
    materialise_as_table,
    materialise_with_metrics,
    run_concurrently,
)
from forecourt.settings import DEFAULT_SHEET, DEFAULT_SITE, Sheet, SiteConfig
from forecourt.sources import outputs
from forecourt.sources.storage import output_folder
from forecourt.sources.tables import (
    resolve_target_warehouse,
    read_path,
    read_table,
    table_path,
)
from forecourt.sources.warehouse import Warehouse

_AD_SUMMARY_COLUMNS = [
    "date_scraped",
    "ad_url",
    "ad_title",
    "make_orig",
    "model_orig",
    "price",
    "mileage",
]


@dataclass(frozen=True)
class LoadPaths:
    """Input, warehouse and report paths for a load."""

    taxonomy: str
    search_pages: str
    detail_pages: str
    target: str
    overflow: str
    failed_links: str
    rejected_cards: str
    counts: str

    @classmethod
    def in_folders(cls, data_dir: str, out_dir: str) -> "LoadPaths":
        """Build the default layout, with inputs in `data_dir` and all outputs in `out_dir`."""
        inputs = ("taxonomy", "search_pages", "detail_pages")
        reports = ("overflow", "failed_links", "rejected_cards", "counts")
        return cls(
            **{table: table_path(data_dir, table) for table in inputs},
            **{report: f"{out_dir}/{report}" for report in reports},
            target=f"{out_dir}/warehouse",
        )


@dataclass(frozen=True)
class LoadResult:
    """Load output: `new_records` with source card lineage, `appended` rows as stored, and counts."""

    new_records: DataFrame
    appended: DataFrame
    counts: dict[str, int]


def run_daily_load(
    spark: SparkSession,
    paths: LoadPaths,
    *,
    test_mode: bool = False,
    n_commits: int = 1,
    stop_after: int | None = None,
    site: SiteConfig = DEFAULT_SITE,
    sheet: Sheet = DEFAULT_SHEET,
) -> LoadResult:
    """Plan the searches, traverse their pages, and append the ads not yet in the warehouse.

    Records are appended in up to `n_commits` batches, never splitting a make across batches. Rerun
    the load to resume after a failure or after it stops at `stop_after` commits. `test_mode` loads
    only the first model with results for each run's first make. A high `n_unprobed_models` count
    usually means the log was crawled with a year other than `sheet.current_year`.
    """
    if n_commits < 1:
        raise ValueError("a load needs at least one commit")
    warehouse = Warehouse(spark, paths.target)
    search_pages = read_path(spark, paths.search_pages, "search_pages")
    models = wanted_models(read_path(spark, paths.taxonomy, "taxonomy"), sheet)
    existing_ids, planned_searches, n_unprobed = run_concurrently(
        spark,
        lambda: materialise(warehouse.known_ids()),
        lambda: materialise_as_table(
            plan_searches(
                models,
                repartition_for_parallelism(search_pages, "fetch_id"),
                site,
                test_mode,
            )
        ),
        lambda: models.join(
            probed_models(models, search_pages, site), MODEL_KEYS, "left_anti"
        ).count(),
    )
    searches = planned_searches.selectExpr("run_id", "url AS search_url", *MODEL_KEYS)
    planned_walks, _ = run_concurrently(
        spark,
        lambda: walk_searches(
            prefilter_result_pages(search_pages, searches), "cards", site
        ).only(searches),
        lambda: outputs.overwrite_csv(
            overflow_report(planned_searches), paths.overflow
        ),
    )

    # Exclude ids from an unfinished load so a restart skips the same cards as the first attempt.
    skipped_ids = existing_ids.join(
        warehouse.unfinished("daily"), "record_id", "left_anti"
    )
    cards = flag_known(planned_walks.cards(*MODEL_KEYS, site=site), skipped_ids, "guid")
    records, counts = _extract_new_records(cards, existing_ids, paths, site)
    counts["n_unprobed_models"] = n_unprobed

    batches = _split_by_make(records, n_commits)
    commit_dirs = [
        warehouse.append(batch, "daily", more_to_come=batch_number < len(batches))
        for batch_number, batch in enumerate(batches[:stop_after], 1)
    ]
    return _finalize_load(records, warehouse.read_commits(commit_dirs), counts, paths)


def run_feed_load(
    spark: SparkSession, paths: LoadPaths, site: SiteConfig = DEFAULT_SITE
) -> LoadResult:
    """Append the ads from the newest-first feed that are not yet in the warehouse.

    The feed is short, so every card's detail page is read and only its id is used to deduplicate.
    """
    warehouse = Warehouse(spark, paths.target)
    search_pages = repartition_for_parallelism(
        read_path(spark, paths.search_pages, "search_pages"), "fetch_id"
    )
    cards = walk_searches(search_pages.filter(is_feed(site)), "cards", site).cards(
        site=site
    )
    cards = cards.withColumn("is_known", lit(False))
    records, counts = _extract_new_records(cards, warehouse.known_ids(), paths, site)
    commit_dir = warehouse.append(records, "feed")
    return _finalize_load(records, warehouse.read_commits([commit_dir]), counts, paths)


def daily_listing_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    target: str | None = None,
    sheet: Sheet = DEFAULT_SHEET,
) -> DataFrame:
    """Run the daily load into `target` or a copy of the warehouse; return the appended records."""
    out_dir = output_folder(spark, out_dir, "daily_listing_load")
    return run_daily_load(
        spark, _resolve_load_paths(spark, data_dir, out_dir, target), sheet=sheet
    ).appended


def full_reload(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a warehouse from the fetch log alone, for an initial load or a rebuild."""
    paths = LoadPaths.in_folders(data_dir, output_folder(spark, out_dir, "full_reload"))
    run_daily_load(spark, paths)
    records = Warehouse(spark, paths.target).read()
    return records.select(
        "record_id", *_AD_SUMMARY_COLUMNS, "production_year", "condition", "seller_id"
    )


def daily_load_restart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Simulate failure recovery: stop a load after one commit, restart it, and audit every id."""
    paths = _resolve_load_paths(
        spark, data_dir, output_folder(spark, out_dir, "daily_load_restart")
    )
    run_daily_load(spark, paths, n_commits=2, stop_after=1)
    run_daily_load(spark, paths, n_commits=2)
    id_stats = (
        Warehouse(spark, paths.target)
        .read()
        .dropna(subset="record_id")
        .groupBy("record_id")
        .agg(count("*").alias("n_rows"), F.max("date_scraped").alias("last_scraped"))
    )
    audit = flag_known(id_stats, known_ids(read_table(spark, data_dir, "listings")))
    return audit.selectExpr(*id_stats.columns, "NOT is_known AS is_new")


def smoke_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the daily load in test mode; return each new record with its source run and model."""
    paths = _resolve_load_paths(
        spark, data_dir, output_folder(spark, out_dir, "smoke_load")
    )
    records = run_daily_load(spark, paths, test_mode=True).new_records
    return records.select("record_id", "run_id", *MODEL_KEYS, "ad_url", "price")


def newest_first_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Load the feed into `target` or a copy of the warehouse; return new ads with feed positions."""
    paths = _resolve_load_paths(
        spark, data_dir, output_folder(spark, out_dir, "newest_first_load"), target
    )
    records = run_feed_load(spark, paths).new_records
    return records.select(
        "record_id", "run_id", "page", "position", *_AD_SUMMARY_COLUMNS
    )


def _resolve_load_paths(
    spark: SparkSession, data_dir: str, out_dir: str, target: str | None = None
) -> LoadPaths:
    warehouse = resolve_target_warehouse(spark, data_dir, out_dir, target)
    return replace(LoadPaths.in_folders(data_dir, out_dir), target=warehouse.root)


def _extract_new_records(
    cards: DataFrame, existing_ids: DataFrame, paths: LoadPaths, site: SiteConfig
) -> tuple[DataFrame, dict[str, int]]:
    """Extract records for the cards not flagged `is_known`, and return them with the load counts.

    Deduplicates by id and excludes `existing_ids`. Also overwrites the failed links and rejected
    cards reports.
    """
    spark = cards.sparkSession
    has_no_link = expr("NOT is_known AND ad_url IS NULL")
    cards, card_counts = materialise_with_metrics(
        cards,
        n_cards=count("*"),
        n_known_cards=count_if("is_known"),
        n_cards_without_link=count_if(has_no_link),
    )

    # Cards with the same link resolve to the same record, so keep only the earliest per link.
    links = get_first_card_per_link(
        cards.filter("NOT is_known").drop("is_known"), EARLIEST_CARD_ORDER
    )
    lineage_columns = [column for column in links.columns if column not in CARD_COLUMNS]
    detail_pages = read_path(spark, paths.detail_pages, "detail_pages")
    merged = materialise_as_table(
        merge_records(
            with_detail_pages(links, detail_pages),
            [*lineage_columns, "http_status", "n_fetches"],
            site,
        )
    )

    has_failed = expr("status = 'no_page'")
    is_rejected = expr("status NOT IN ('ok', 'no_page')")
    report_columns = ["run_id", "fetch_id", "position", "guid", "ad_url"]
    missing_links = cards.filter(has_no_link).selectExpr(
        *report_columns, "'no_link' AS reason"
    )
    rejected_pages = merged.filter(is_rejected).selectExpr(
        *report_columns, "status AS reason"
    )
    id_counts = merged.groupBy("status", "record_id").count()
    page_counts, _, _ = run_concurrently(
        spark,
        flag_known(id_counts, existing_ids)
        .agg(
            zeroifnull(F.sum(when(has_failed, col("count")))).alias("n_failed_links"),
            zeroifnull(F.sum(when(is_rejected, col("count")))).alias(
                "n_rejected_pages"
            ),
            expr("count_if(status = 'ok' AND is_known) AS n_known_records"),
        )
        .first,
        lambda: outputs.overwrite_csv(
            missing_links.unionByName(rejected_pages), paths.rejected_cards
        ),
        lambda: outputs.overwrite_csv(
            build_failure_report(merged.filter(has_failed)), paths.failed_links
        ),
    )
    deduplicated = top_n_per_key(
        merged.filter("status = 'ok'"), ["record_id"], EARLIEST_CARD_ORDER
    )
    new_records = deduplicated.join(existing_ids, "record_id", "left_anti").selectExpr(
        *lineage_columns, *RECORD_COLUMNS
    )
    return new_records, card_counts | page_counts.asDict()


def _split_by_make(records: DataFrame, n_batches: int) -> list[DataFrame]:
    if n_batches == 1:
        return [records]
    records = materialise_as_table(records)
    # Safe to collect: the number of planned makes is bounded by the rows in the sheet's range.
    makes = sorted(row.make for row in records.select("make").distinct().collect())
    make_groups = [
        makes[start::n_batches] for start in range(min(n_batches, len(makes)))
    ]
    return [records.filter(col("make").isin(group)) for group in make_groups] or [
        records
    ]


def _finalize_load(
    records: DataFrame, appended: DataFrame, counts: dict, paths: LoadPaths
) -> LoadResult:
    counts = counts | {"n_written": appended.count()}
    outputs.report_metrics(records.sparkSession, paths.counts, counts)
    lineage_columns = [
        column for column in records.columns if column not in RECORD_COLUMNS
    ]
    return LoadResult(to_records(records, keep=lineage_columns), appended, counts)
