"""Classify each card by its daily load outcome: loaded as a record, or the reason it was skipped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from forecourt.functions.addresses import is_feed, parse_search_facets
from forecourt.operators.links import (
    EARLIEST_CARD_ORDER,
    LINK_KEYS,
    with_last_fetch,
    with_parsed_page,
)
from forecourt.operators.records import flag_known
from forecourt.operators.search_pages import explode_cards
from forecourt.operators.search_tree import plan_searches, probed_models
from forecourt.operators.skew import join_skewed
from forecourt.operators.walks import WALK_KEYS, parse_result_fetches, walk_fetches
from forecourt.session import materialise_as_table
from forecourt.settings import SiteConfig

_SLUG_COLUMNS = ["make_slug", "model_slug"]

_PAGE_OUTCOME_SQL = """
    CASE WHEN is_feed THEN 'feed'
         WHEN NOT is_wanted THEN 'unwanted_model'
         WHEN NOT is_probed THEN 'plan_not_probed'
         WHEN NOT is_planned THEN 'off_plan'
         WHEN NOT is_read THEN 'not_read' END
"""
_CARD_OUTCOME_SQL = (
    "CASE WHEN is_known THEN 'known' WHEN ad_url IS NULL THEN 'no_link' END"
)
_LINK_OUTCOME_SQL = """
    CASE WHEN n_fetches = 0 THEN 'not_fetched'
         WHEN status != 'ok' THEN status
         WHEN is_known THEN 'known_document' END
"""


def classify_cards(
    models: DataFrame,
    search_pages: DataFrame,
    detail_pages: DataFrame,
    known_ids: DataFrame,
    site: SiteConfig,
) -> DataFrame:
    """Return every result card with its `outcome`, and its `record_id` if its detail page is valid."""
    fetches = materialise_as_table(parse_result_fetches(search_pages, "cards"))
    pages = fetches.select("fetch_id", "run_id", "fetched_at", "cards").join(
        _classify_pages(fetches, models, search_pages, site), "fetch_id"
    )
    cards = materialise_as_table(
        flag_known(explode_cards(pages, site), known_ids, "guid").selectExpr(
            *EARLIEST_CARD_ORDER,
            *LINK_KEYS,
            "guid",
            f"coalesce(outcome, {_CARD_OUTCOME_SQL}) AS outcome",
        )
    )

    candidates = cards.filter("outcome IS NULL").drop("outcome")
    links = _classify_links(
        candidates.select(*LINK_KEYS).distinct(), detail_pages, known_ids
    )
    candidates = materialise_as_table(join_skewed(candidates, links, LINK_KEYS))
    sort_key = struct(*EARLIEST_CARD_ORDER)
    earliest_cards = candidates.groupBy("record_id").agg(
        F.min(sort_key).alias("winner")
    )
    dedup_outcome = when(sort_key == col("winner"), "loaded").otherwise("repeat")
    return (
        join_skewed(candidates, earliest_cards, ["record_id"], "left")
        .withColumn("outcome", coalesce("outcome", dedup_outcome))
        .unionByName(cards.filter("outcome IS NOT NULL"), allowMissingColumns=True)
        .select("fetch_id", "position", "run_id", "guid", "outcome", "record_id")
    )


def _classify_pages(
    fetches: DataFrame, models: DataFrame, search_pages: DataFrame, site: SiteConfig
) -> DataFrame:
    """Return the `outcome` shared by all cards of each `fetch_id`, or null if the load reads them."""
    planned_searches = plan_searches(models, search_pages, site)
    flag_lookups = {
        "is_wanted": models.select(*_SLUG_COLUMNS),
        "is_probed": probed_models(models, search_pages, site).select(
            "run_id", *_SLUG_COLUMNS
        ),
        "is_planned": planned_searches.select("run_id", "url").toDF(*WALK_KEYS),
        "is_read": walk_fetches(fetches, "cards", site).pages().select("fetch_id"),
    }
    pages = fetches.select(
        "fetch_id",
        *WALK_KEYS,
        *parse_search_facets("search_url"),
        is_feed(site, "search_url").alias("is_feed"),
    )
    for flag, lookup in flag_lookups.items():
        pages = join_skewed(
            pages, lookup.distinct().withColumn(flag, lit(True)), lookup.columns, "left"
        )
    return pages.fillna(False, list(flag_lookups)).selectExpr(
        "fetch_id", f"{_PAGE_OUTCOME_SQL} AS outcome"
    )


def _classify_links(
    links: DataFrame, detail_pages: DataFrame, known_ids: DataFrame
) -> DataFrame:
    """Return each link's `record_id` and skip reason (`outcome`), which is null if it is not skipped."""
    pages = with_parsed_page(
        with_last_fetch(links, detail_pages), detail_pages, ["record_id"]
    )
    ids = pages.withColumn(
        "record_id", expr("IF(status = 'ok', document['record_id'], NULL)")
    )
    return flag_known(ids, known_ids).selectExpr(
        *LINK_KEYS, "record_id", f"{_LINK_OUTCOME_SQL} AS outcome"
    )
