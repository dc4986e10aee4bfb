"""Jobs that parse fetched pages into tables and monitor for silent data quality issues."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.functions.addresses import parse_search_facets
from forecourt.operators import detail_pages, merge, search_pages
from forecourt.schema import DOCUMENT_PATHS
from forecourt.session import materialise
from forecourt.settings import DEFAULT_SITE, SiteConfig
from forecourt.sources import outputs
from forecourt.sources.storage import output_folder
from forecourt.sources.tables import read_for_parsing, read_table


def search_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the search facets and hit count (-1 if unknown) from every probe."""
    probes = search_pages.extract_hit_counts(
        read_for_parsing(spark, data_dir, "search_pages")
    )
    return probes.select(
        "fetch_id", "run_id", "url", *parse_search_facets("url"), "hits"
    )


def result_cards(
    spark: SparkSession, data_dir: str, site: SiteConfig = DEFAULT_SITE
) -> DataFrame:
    """Extract every card on the search pages: id, link, title, names, price, mileage and power."""
    cards = search_pages.extract_cards(
        read_for_parsing(spark, data_dir, "search_pages"), site
    )
    return cards.drop("run_id", "fetched_at")


def detail_page_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate detail page fetches, giving the reason for each reject. Writes `quarantine`."""
    out_dir = output_folder(spark, out_dir, "detail_page_validation")
    statuses = materialise(
        detail_pages.get_page_statuses(_read_detail_pages(spark, data_dir))
    )
    rejects = statuses.filter("status != 'ok'").selectExpr(
        "fetch_id", "url", "status AS reason"
    )
    outputs.overwrite_table(rejects, f"{out_dir}/quarantine")
    return statuses.drop("url")


def listing_json_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the vehicle, price, location and seller fields of each embedded JSON document."""
    columns = [
        column for column in DOCUMENT_PATHS if column not in ("options", "description")
    ]
    return detail_pages.extract_document_texts(
        _read_detail_pages(spark, data_dir), columns
    )


def description_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the seller's HTML description in each embedded JSON document to plain text."""
    return detail_pages.extract_document_texts(
        _read_detail_pages(spark, data_dir), ["description"]
    )


def section_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the label-value pairs from the six labelled sections of each detail page."""
    return detail_pages.extract_labelled_pairs(
        _read_detail_pages(spark, data_dir), "fetch_id"
    )


def section_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each page's section labels to record columns, keeping one value per column."""
    return detail_pages.extract_labelled_columns(_read_detail_pages(spark, data_dir))


def equipment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each ad's equipment into one row per feature, for filtering and analysis."""
    return detail_pages.extract_ad_features(_read_detail_pages(spark, data_dir))


def merged_records(
    spark: SparkSession,
    data_dir: str,
    keep_zeros: bool = False,
    site: SiteConfig = DEFAULT_SITE,
) -> DataFrame:
    """Merge document, card and sections into a record for every run and link with a valid page.

    These are the loads' input records, before plan filtering, known-ad checks or deduplication.
    """
    pages = _read_cards_with_pages(spark, data_dir, site)
    merged = merge.merge_records(pages, ["run_id"], site, keep_zeros)
    return merged.filter("status = 'ok'").drop("status")


def field_provenance(
    spark: SparkSession, data_dir: str, site: SiteConfig = DEFAULT_SITE
) -> DataFrame:
    """Count, per column, how often each source supplied the value and how often a 0 was skipped."""
    return merge.count_field_sources(_read_cards_with_pages(spark, data_dir, site))


def source_conflicts(
    spark: SparkSession, data_dir: str, site: SiteConfig = DEFAULT_SITE
) -> DataFrame:
    """List conflicts between an ad's card and document that merging by precedence would hide."""
    return merge.find_source_conflicts(_read_cards_with_pages(spark, data_dir, site))


def unmapped_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find section labels that map to no column, to detect renamed and new fields on the site."""
    return detail_pages.find_unmapped_labels(_read_detail_pages(spark, data_dir))


def json_path_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the documents' JSON paths and types to catch schema drift before it empties a column."""
    return detail_pages.profile_document_schema(_read_detail_pages(spark, data_dir))


def _read_detail_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "detail_pages")


def _read_cards_with_pages(
    spark: SparkSession, data_dir: str, site: SiteConfig
) -> DataFrame:
    search_fetches = read_for_parsing(spark, data_dir, "search_pages")
    return merge.join_cards_with_pages(
        search_fetches, read_table(spark, data_dir, "detail_pages"), site
    )
