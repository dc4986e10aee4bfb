"""Crawl monitoring jobs: pagination coverage, fetch failures and changes on the site."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.functions.addresses import is_result_page
from forecourt.functions.fetches import is_readable
from forecourt.operators import links, walks
from forecourt.operators.card_outcomes import classify_cards
from forecourt.operators.records import known_ids
from forecourt.operators.search_pages import extract_cards
from forecourt.operators.search_tree import model_states, plan_searches
from forecourt.operators.sightings import find_repriced_ads
from forecourt.operators.taxonomy import wanted_models
from forecourt.session import materialise
from forecourt.settings import DEFAULT_SHEET, DEFAULT_SITE, Sheet, SiteConfig
from forecourt.sources import outputs
from forecourt.sources.storage import output_folder
from forecourt.sources.tables import read_for_parsing, read_table


def model_crawl_status(
    spark: SparkSession,
    data_dir: str,
    site: SiteConfig = DEFAULT_SITE,
    sheet: Sheet = DEFAULT_SHEET,
) -> DataFrame:
    """Report how each wanted model is searched, and which ones the plan silently skips."""
    models = wanted_models(read_table(spark, data_dir, "taxonomy"), sheet)
    return model_states(models, _read_search_pages(spark, data_dir), site)


def page_requests(
    spark: SparkSession, data_dir: str, site: SiteConfig = DEFAULT_SITE
) -> DataFrame:
    """Expand each search into its page URLs and count the fetches per page."""
    return walks.requested_pages(_read_search_pages(spark, data_dir), site)


def page_walk(
    spark: SparkSession, data_dir: str, site: SiteConfig = DEFAULT_SITE
) -> DataFrame:
    """Traverse each search's pages in order, up to the first missing, unreadable or empty page."""
    return walks.with_card_counts(_read_walks(spark, data_dir, site))


def walk_shortfall(
    spark: SparkSession,
    data_dir: str,
    site: SiteConfig = DEFAULT_SITE,
    sheet: Sheet = DEFAULT_SHEET,
) -> DataFrame:
    """Compare each planned search's hit count with the ads it returned, to find searches to retry."""
    models = wanted_models(read_table(spark, data_dir, "taxonomy"), sheet)
    planned_searches = plan_searches(models, _read_search_pages(spark, data_dir), site)
    return walks.compute_shortfalls(
        planned_searches, _read_walks(spark, data_dir, site)
    )


def card_load_outcomes(
    spark: SparkSession,
    data_dir: str,
    site: SiteConfig = DEFAULT_SITE,
    sheet: Sheet = DEFAULT_SHEET,
) -> DataFrame:
    """Classify each card by whether the daily load appends its ad, or where and why it is dropped.

    Uses the search plan for `sheet.current_year`.
    """
    return classify_cards(
        materialise(wanted_models(read_table(spark, data_dir, "taxonomy"), sheet)),
        _read_search_pages(spark, data_dir),
        read_table(spark, data_dir, "detail_pages"),
        known_ids(read_table(spark, data_dir, "listings")),
        site,
    )


def detail_fetch_queue(
    spark: SparkSession, data_dir: str, site: SiteConfig = DEFAULT_SITE
) -> DataFrame:
    """List the detail page links each run must fetch for ads not yet in the warehouse."""
    existing_ids = known_ids(read_table(spark, data_dir, "listings"))
    return links.find_links_to_fetch(
        _read_search_pages(spark, data_dir), existing_ids, site
    )


def failed_links(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    site: SiteConfig = DEFAULT_SITE,
) -> DataFrame:
    """Report the queued links whose detail page a run could not read. Writes `failed_links`."""
    out_dir = output_folder(spark, out_dir, "failed_links")
    fetch_queue = detail_fetch_queue(spark, data_dir, site)
    details = read_table(spark, data_dir, "detail_pages")
    latest_fetches = links.with_last_fetch(
        fetch_queue, details, is_readable=is_readable()
    )
    failures = materialise(
        links.build_failure_report(latest_fetches.filter("is_readable IS NOT TRUE"))
    )
    outputs.overwrite_csv(failures, f"{out_dir}/failed_links")
    return failures


def failed_link_retry_queue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify failed links as retryable, recovered, loaded or gone. Writes `retry_links`."""
    out_dir = output_folder(spark, out_dir, "failed_link_retry_queue")
    details, listings = (
        read_table(spark, data_dir, name) for name in ("detail_pages", "listings")
    )
    states = materialise(links.get_retry_states(details, listings))
    outputs.overwrite_csv(
        states.filter("state = 'retry'").drop("state"), f"{out_dir}/retry_links"
    )
    return states


def detail_fetch_waste(
    spark: SparkSession, data_dir: str, site: SiteConfig = DEFAULT_SITE
) -> DataFrame:
    """Count the requests and bytes that each run spent on unnecessary detail page fetches."""
    cards = extract_cards(
        _read_search_pages(spark, data_dir).filter(is_result_page()), site
    )
    existing_ids = known_ids(read_table(spark, data_dir, "listings"))
    return links.summarise_fetch_purposes(
        cards, read_table(spark, data_dir, "detail_pages"), existing_ids
    )


def run_metrics(
    spark: SparkSession, data_dir: str, site: SiteConfig = DEFAULT_SITE
) -> DataFrame:
    """Count each run's probes, searches, cards, known ads, detail pages and failures."""
    return walks.compute_run_counters(
        read_table(spark, data_dir, "search_pages"),
        read_table(spark, data_dir, "detail_pages"),
        _read_walks(spark, data_dir, site),
        known_ids(read_table(spark, data_dir, "listings")),
    )


def card_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect card price changes for known ads, which the daily load misses because it skips them."""
    cards = extract_cards(_read_search_pages(spark, data_dir))
    return find_repriced_ads(cards, read_table(spark, data_dir, "listings"))


def ad_turnover(
    spark: SparkSession, data_dir: str, site: SiteConfig = DEFAULT_SITE
) -> DataFrame:
    """Count the ads added to and removed from a search between consecutive complete walks."""
    return walks.compute_turnover(_read_walks(spark, data_dir, site))


def _read_search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "search_pages")


def _read_walks(spark: SparkSession, data_dir: str, site: SiteConfig) -> walks.Walks:
    return walks.walk_searches(_read_search_pages(spark, data_dir), "guids", site)
