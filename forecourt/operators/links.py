"""Links from cards to detail pages, and their fetch outcomes."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    expr,
    max_by,
    min_by,
    octet_length,
    struct,
    when,
    zeroifnull,
)

from forecourt.functions.addresses import is_result_page
from forecourt.functions.fetches import is_readable
from forecourt.operators.detail_pages import parse_detail_pages, with_html
from forecourt.operators.records import flag_known
from forecourt.operators.search_pages import extract_cards
from forecourt.operators.skew import (
    join_skewed,
    bloom_prefilter,
    repartition_for_parallelism,
)
from forecourt.session import materialise, materialise_as_table
from forecourt.settings import DEFAULT_SITE, SiteConfig

LINK_KEYS = ["run_id", "ad_url"]
EARLIEST_CARD_ORDER = ["fetched_at", "fetch_id", "position"]


def get_first_card_per_link(cards: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return the first card by `order_by` for each run and link, with the card count `n_cards`."""
    card = struct(*[column for column in cards.columns if column not in LINK_KEYS])
    return (
        cards.filter("ad_url IS NOT NULL")
        .groupBy(*LINK_KEYS)
        .agg(min_by(card, struct(*order_by)).alias("card"), count("*").alias("n_cards"))
        .select(*LINK_KEYS, "card.*", "n_cards")
    )


def find_links_to_fetch(
    search_pages: DataFrame, known_ids: DataFrame, site: SiteConfig = DEFAULT_SITE
) -> DataFrame:
    """Return the links on each run's result pages whose ad is not in `known_ids`."""
    cards = extract_cards(search_pages.filter(is_result_page()), site)
    new_cards = flag_known(cards, known_ids, "guid").filter("NOT is_known")
    order_by = ["fetch_id", "position"]
    return get_first_card_per_link(
        new_cards.select(*LINK_KEYS, "guid", *order_by), order_by
    )


def with_last_fetch(
    links: DataFrame, detail_pages: DataFrame, **fetch_columns: Column
) -> DataFrame:
    """Add each link's fetch count within its run (`n_fetches`) and its last fetch's metadata.

    The metadata is `detail_fetch_id`, `detail_fetched_at`, `http_status` and any extra
    `fetch_columns`. The HTML is not read unless one of `fetch_columns` references it.
    """
    fetch_columns |= {
        "detail_fetched_at": col("fetched_at"),
        "http_status": col("http_status"),
    }
    last_fetches = detail_pages.groupBy("run_id", col("url").alias("ad_url")).agg(
        count("*").alias("n_fetches"),
        F.max("fetch_id").alias("detail_fetch_id"),
        *[
            max_by(column, "fetch_id").alias(name)
            for name, column in fetch_columns.items()
        ],
    )
    return links.join(last_fetches, LINK_KEYS, "left").fillna(0, "n_fetches")


def with_parsed_page(
    fetched_links: DataFrame,
    detail_pages: DataFrame,
    columns: Sequence[str],
    parts: Sequence[str] = (),
    page_transform: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Join the output of `with_last_fetch` to the `parse_detail_pages` fields for that fetch.

    Fetches are filtered and parsed during the log scan, so only the parsed fields of required pages
    are shuffled. Links without a readable page get the status 'no_page'. `page_transform` adds
    columns before the shuffle, so a job that selects only those avoids shuffling the others.
    """
    links = materialise_as_table(fetched_links)
    fetch_ids = links.filter("http_status = 200").selectExpr(
        "detail_fetch_id AS fetch_id"
    )
    pages = bloom_prefilter(
        with_html(detail_pages, "fetch_id"), fetch_ids, ["fetch_id"]
    )
    parsed = parse_detail_pages(
        repartition_for_parallelism(pages, "fetch_id", scan=detail_pages),
        columns,
        parts,
    )
    parsed = page_transform(parsed) if page_transform else parsed
    # Force a sort-merge join: compressed pages can look small enough to broadcast when they aren't.
    parsed = parsed.withColumnRenamed("fetch_id", "detail_fetch_id").hint("merge")
    return links.join(parsed, "detail_fetch_id", "left").fillna("no_page", "status")


def build_failure_report(failed_links: DataFrame) -> DataFrame:
    """Report a failure `reason` for each `with_last_fetch` row that returned no page."""
    reason = """
        CASE WHEN n_fetches = 0 THEN 'not_fetched'
             WHEN http_status IS NULL THEN 'no_answer'
             WHEN http_status != 200 THEN 'http_error'
             ELSE 'empty_page' END
    """
    return failed_links.selectExpr(
        "run_id", "ad_url AS link", f"{reason} AS reason", "http_status", "n_fetches"
    )


def summarise_fetch_purposes(
    cards: DataFrame, detail_pages: DataFrame, known_ids: DataFrame
) -> DataFrame:
    """Aggregate each run's detail fetches by `purpose`: 'needed', or why they were unnecessary.

    A fetch is unnecessary if no card in the run has the link ('no_card'), if all such cards belong
    to ads in `known_ids` ('known_ad'), or if the run had already read the page ('repeat').
    """
    card_links = (
        flag_known(cards.select(*LINK_KEYS, "guid"), known_ids, "guid")
        .groupBy(*LINK_KEYS)
        .agg(bool_and("is_known").alias("is_known"))
    )
    fetches = detail_pages.select(
        "run_id",
        col("url").alias("ad_url"),
        "fetch_id",
        "attempts",
        is_readable().alias("is_readable"),
        zeroifnull(octet_length("html")).alias("n_bytes"),
    ).transform(materialise)
    first_read = expr("min(fetch_id) FILTER (WHERE is_readable) AS first_read")
    links = (
        fetches.groupBy(*LINK_KEYS).agg(first_read).join(card_links, LINK_KEYS, "left")
    )
    purpose = """
        CASE WHEN is_known IS NULL THEN 'no_card'
             WHEN is_known THEN 'known_ad'
             WHEN fetch_id > first_read THEN 'repeat'
             ELSE 'needed' END
    """
    return (
        join_skewed(fetches, links, LINK_KEYS)
        .groupBy("run_id", expr(purpose).alias("purpose"))
        .agg(
            count("*").alias("n_fetches"),
            F.sum("attempts").alias("n_requests"),
            F.sum("n_bytes").alias("n_bytes"),
        )
    )


def get_retry_states(detail_pages: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the last failure and retry state of each link that has failed at least once."""
    has_failed = ~is_readable()
    fetch = struct("fetched_at", "fetch_id", "http_status")
    histories = (
        detail_pages.select("url", fetch.alias("fetch"), has_failed.alias("has_failed"))
        .groupBy("url")
        .agg(
            count_if("has_failed").alias("n_failures"),
            F.max("fetch").alias("last_fetch"),
            F.max(when(col("has_failed"), col("fetch"))).alias("last_failure"),
        )
        .filter("n_failures > 0")
    )
    loaded_urls = listings.selectExpr("ad_url AS url", "true AS is_loaded").distinct()
    return histories.join(loaded_urls, "url", "left").selectExpr(
        "url",
        "n_failures",
        "last_failure.fetched_at AS last_failed_at",
        "last_failure.http_status AS last_status",
        """CASE WHEN last_fetch.fetch_id != last_failure.fetch_id THEN 'recovered'
                WHEN is_loaded THEN 'loaded'
                WHEN last_failure.http_status IN (404, 410) THEN 'gone'
                ELSE 'retry' END AS state""",
    )
