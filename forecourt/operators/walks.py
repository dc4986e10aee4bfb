"""Pagination walks (traversals of one search's result pages in one run) and their metrics."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    max_by,
    min_by,
    sequence,
    when,
)

from forecourt.functions.addresses import (
    is_result_page,
    extract_page_number,
    strip_page_param,
)
from forecourt.functions.fetches import is_readable, readable_html
from forecourt.operators.ordering import Ordering
from forecourt.operators.records import flag_known
from forecourt.operators.search_pages import (
    UNKNOWN_HITS,
    explode_cards,
    last_page,
    parse_search_pages,
)
from forecourt.operators.skew import (
    join_skewed,
    bloom_prefilter,
    repartition_for_parallelism,
)
from forecourt.session import materialise
from forecourt.settings import DEFAULT_SITE, SiteConfig

WALK_KEYS = ["run_id", "search_url"]

_PAGE_BLOCK_SIZE = 1 << 16


@dataclass(frozen=True)
class Walks:
    """Walk results: `outcomes` has one row per run and search, `logged` one per fetched page."""

    outcomes: DataFrame
    logged: DataFrame

    def only(self, searches: DataFrame) -> "Walks":
        """Filter the walks to `searches`, propagating its extra columns to pages and cards."""
        return replace(self, outcomes=self.outcomes.join(searches, WALK_KEYS))

    def pages(self) -> DataFrame:
        """Return the latest fetch of each page read, joined to its walk's columns."""
        return join_skewed(self.logged, self.outcomes, WALK_KEYS).filter(
            "page <= pages_read"
        )

    def guids(self) -> DataFrame:
        """Return one row per card read, with its `guid` and its walk's columns."""
        return self.pages().select(
            *self.outcomes.columns, explode("guids").alias("guid")
        )

    def cards(self, *walk_columns: str, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
        """Return one row per card read, with all card fields."""
        page_columns = ["run_id", "page", "fetch_id", "fetched_at", "cards"]
        return explode_cards(self.pages().select(*page_columns, *walk_columns), site)


def walk_searches(
    search_pages: DataFrame, content_column: str, site: SiteConfig = DEFAULT_SITE
) -> Walks:
    """Traverse each search from page 1 to its `last_page`, or to the first page without cards.

    `content_column` selects what to parse from the pages: 'cards', or the cheaper 'guids'.
    """
    return walk_fetches(
        parse_result_fetches(search_pages, content_column), content_column, site
    )


def prefilter_result_pages(search_pages: DataFrame, searches: DataFrame) -> DataFrame:
    """Prefilter the scan to the result pages of `searches` with a Bloom filter.

    The filter needs no shuffle, but may let a few false positives through.
    """
    pages = search_pages.filter(is_result_page()).withColumn(
        "search_url", strip_page_param()
    )
    return repartition_for_parallelism(
        bloom_prefilter(pages, searches, WALK_KEYS), "fetch_id", scan=search_pages
    )


def parse_result_fetches(search_pages: DataFrame, content_column: str) -> DataFrame:
    """Parse each result page fetch into its search, `page`, `page_labels` and `content_column`."""
    return parse_search_pages(
        _select_result_fetches(search_pages), "page_labels", content_column
    )


def walk_fetches(
    fetches: DataFrame, content_column: str, site: SiteConfig = DEFAULT_SITE
) -> Walks:
    """Compute the walks from the output of `parse_result_fetches`.

    A walk can stop only at page 1, at a logged page or right after one. It stops at the lowest such
    page without cards, which an aggregation finds without moving all of a search's pages to one
    partition.
    """
    logged = materialise(
        _aggregate_fetches_by_page(
            fetches, site, "fetch_id", "fetched_at", content_column
        )
    )
    state_expr = f"nvl2({content_column}, IF(size({content_column}) > 0, 'has_cards', 'empty'), 'unreadable')"
    candidate_stops = f"stack(3, 1L, NULL, bigint(page), {state_expr}, page + 1L, NULL) AS (page, state)"
    outcomes = (
        logged.selectExpr(*WALK_KEYS, "announced", candidate_stops)
        .filter("page IS NOT NULL")
        .groupBy(*WALK_KEYS, "page")
        .agg(
            expr("coalesce(max(state), 'missing') AS state"),
            expr("max(announced) AS announced"),
        )
        .groupBy(*WALK_KEYS)
        .agg(
            _announced_last_page(site),
            expr(
                "min(struct(page, state)) FILTER (WHERE state != 'has_cards') AS stop"
            ),
        )
        .selectExpr(
            *WALK_KEYS,
            "last_page",
            "int(least(stop.page - 1, last_page)) AS pages_read",
            "IF(stop.page > last_page, 'complete', stop.state) AS stop_reason",
        )
    )
    return Walks(outcomes, logged)


def requested_pages(
    search_pages: DataFrame, site: SiteConfig = DEFAULT_SITE
) -> DataFrame:
    """Return one row per page in each search's pagination range, with its fetch count."""
    fetches = _select_result_fetches(search_pages).withColumn(
        "html", expr("IF(page = 1, html, NULL)")
    )
    logged = materialise(
        _aggregate_fetches_by_page(parse_search_pages(fetches, "page_labels"), site)
    )
    # The reported page count is unbounded, so explode it in blocks spread across tasks to avoid skew.
    n_partitions = int(
        search_pages.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    block_pages_expr = (
        f"sequence(first, first + least(last_page - first, {_PAGE_BLOCK_SIZE - 1}))"
    )
    return (
        logged.groupBy(*WALK_KEYS)
        .agg(_announced_last_page(site))
        .filter("last_page >= 1")
        .withColumn(
            "first", explode(sequence(lit(1), "last_page", lit(_PAGE_BLOCK_SIZE)))
        )
        .repartition(n_partitions, *WALK_KEYS, "first")
        .withColumn("page", explode(expr(block_pages_expr)))
        .join(logged, [*WALK_KEYS, "page"], "left")
        .selectExpr(
            *WALK_KEYS,
            "page",
            "search_url || '&page=' || page AS page_url",
            "last_page",
            "coalesce(n_fetches, 0) AS n_fetches",
        )
    )


def with_card_counts(walks: Walks) -> DataFrame:
    """Return each walk's outcome with the number of cards on the pages it read."""
    return (
        join_skewed(
            walks.logged.selectExpr(*WALK_KEYS, "page", "size(guids) AS n"),
            walks.outcomes,
            WALK_KEYS,
        )
        .groupBy(*walks.outcomes.columns)
        .agg(expr("sum(IF(page <= pages_read, n, 0)) AS n_cards"))
        .select(*WALK_KEYS, "last_page", "pages_read", "n_cards", "stop_reason")
    )


def compute_shortfalls(planned_searches: DataFrame, walks: Walks) -> DataFrame:
    """Count, per planned search, the reported hits that are missing from the pages read."""
    observed_counts = (
        walks.guids()
        .groupBy("run_id", col("search_url").alias("url"))
        .agg(count_distinct("guid").alias("n_ads"), count("guid").alias("n_cards"))
    )
    return (
        planned_searches.join(observed_counts, ["run_id", "url"], "left")
        .fillna(0, ["n_ads", "n_cards"])
        .selectExpr(
            "run_id",
            "url",
            "hits",
            "n_ads",
            "n_cards - n_ads AS n_repeats",
            f"IF(hits = {UNKNOWN_HITS}, NULL, greatest(hits - n_ads, 0)) AS shortfall",
        )
    )


def compute_turnover(walks: Walks) -> DataFrame:
    """Count, per complete walk, the ads added and removed since the search's previous one."""
    walk_starts = (
        join_skewed(
            walks.logged, walks.outcomes.filter("stop_reason = 'complete'"), WALK_KEYS
        )
        .groupBy(*WALK_KEYS, "pages_read")
        .agg(expr("min(fetched_at) FILTER (WHERE page <= pages_read) AS started_at"))
    )
    ordering = Ordering(["search_url"], ["started_at", "run_id"])
    complete_walks = ordering.with_neighbours(ordering.sliced(walk_starts), "run_id")

    # Emit two rows per ad: "present" for its own walk and "previously present" for the next walk.
    presence_expr = "stack(2, run_id, true, next.run_id, false) AS (run_id, is_present)"
    changes = (
        Walks(complete_walks, walks.logged)
        .guids()
        .selectExpr("search_url", "guid", presence_expr)
        .dropna()
        .groupBy(*WALK_KEYS, "guid")
        .agg(
            expr("any(is_present) AS is_there"),
            expr("any(NOT is_present) AS was_there"),
        )
        .groupBy(*WALK_KEYS)
        .agg(
            expr("count_if(is_there) AS n_ads"),
            expr("count_if(NOT was_there) AS n_appeared"),
            expr("count_if(NOT is_there) AS n_vanished"),
        )
    )
    return complete_walks.join(changes, WALK_KEYS, "left").selectExpr(
        *WALK_KEYS,
        "coalesce(n_ads, 0) AS n_ads",
        "previous.run_id AS previous_run_id",
        "nvl2(previous, coalesce(n_appeared, 0), NULL) AS n_appeared",
        "nvl2(previous, coalesce(n_vanished, 0), NULL) AS n_vanished",
    )


def compute_run_counters(
    search_pages: DataFrame,
    detail_pages: DataFrame,
    walks: Walks,
    existing_ids: DataFrame,
) -> DataFrame:
    """Compute each run's start and end times and its fetch, failure, search and card counts."""
    fetch_metrics = (
        search_pages.withColumn(
            "kind", when(is_result_page(), "results").otherwise("probe")
        )
        .unionByName(detail_pages.withColumn("kind", lit("detail")))
        .groupBy("run_id")
        .agg(
            expr("min(fetched_at) AS started_at"),
            expr("max(fetched_at) AS ended_at"),
            expr("count_if(kind = 'probe') AS n_probes"),
            expr("count_if(kind = 'detail') AS n_details"),
            expr("count_if(http_status IS NULL) AS n_exhausted"),
            count_if(~is_readable()).alias("n_unreadable"),
        )
    )
    search_metrics = walks.outcomes.groupBy("run_id").agg(
        count("*").alias("n_searches")
    )
    card_metrics = (
        flag_known(walks.guids(), existing_ids, "guid")
        .groupBy("run_id")
        .agg(count("*").alias("n_cards"), count_if("is_known").alias("n_known"))
    )
    walk_columns = ["n_searches", "n_cards", "n_known"]
    fetch_columns = ["n_details", "n_unreadable", "n_exhausted"]
    return (
        fetch_metrics.join(search_metrics, "run_id", "left")
        .join(card_metrics, "run_id", "left")
        .fillna(0, walk_columns)
        .select(
            "run_id",
            "started_at",
            "ended_at",
            "n_probes",
            *walk_columns,
            *fetch_columns,
        )
    )


def _select_result_fetches(search_pages: DataFrame) -> DataFrame:
    return search_pages.filter(is_result_page()).select(
        "run_id",
        strip_page_param().alias("search_url"),
        extract_page_number().alias("page"),
        "fetch_id",
        "fetched_at",
        readable_html().alias("html"),
    )


def _aggregate_fetches_by_page(
    fetches: DataFrame, site: SiteConfig, *latest_fetch_columns: str
) -> DataFrame:
    """Aggregate fetches to one row per page.

    On page 1, `announced` is the last page number reported by its earliest fetch.
    """
    return fetches.groupBy(*WALK_KEYS, "page").agg(
        count("*").alias("n_fetches"),
        min_by(when(col("page") == 1, last_page(site)), "fetch_id").alias("announced"),
        *[max_by(column, "fetch_id").alias(column) for column in latest_fetch_columns],
    )


def _announced_last_page(site: SiteConfig) -> Column:
    return coalesce(F.max("announced"), lit(site.max_pages)).alias("last_page")
