"""Plan the searches each run must crawl, based on its logged hit counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    max_by,
    min_by,
    struct,
    when,
)

from forecourt.functions.addresses import is_result_page, build_search_url
from forecourt.operators.search_pages import UNKNOWN_HITS, extract_hit_counts
from forecourt.operators.skew import join_skewed
from forecourt.operators.taxonomy import FACETS, MODEL_KEYS, facet_values
from forecourt.schema import OVERFLOW_COLUMNS
from forecourt.session import materialise
from forecourt.settings import DEFAULT_SITE, SiteConfig

_SEARCH_KEYS = ["run_id", "url"]
_LEAF_COLUMNS = [*_SEARCH_KEYS, "level", "make_slug", "model_slug", *FACETS, "hits"]


def plan_searches(
    models: DataFrame,
    search_pages: DataFrame,
    site: SiteConfig = DEFAULT_SITE,
    test_mode: bool = False,
) -> DataFrame:
    """Return the leaves of each run's search tree, with their `make` and `model`.

    The roots are the target models that the run probed. Searches over the site's hit limit are
    split by year, then body type, then gear, and searches with no hits are dropped. In `test_mode`,
    each run keeps only the first crawlable model of its first make.
    """
    hit_counts = materialise(
        extract_hit_counts(search_pages)
        .groupBy(*_SEARCH_KEYS)
        .agg(max_by("hits", "fetch_id").alias("hits"))
    )
    roots = join_skewed(hit_counts, _build_root_searches(models, site), ["url"])
    is_crawlable = (col("hits") != 0) & (col("hits") <= site.skip_above)
    searches = (
        _select_first_model(roots, is_crawlable) if test_mode else roots
    ).filter(is_crawlable)
    for facet, values in facet_values(site).items():
        searches = _split_by_facet(searches, facet, values, hit_counts, site)

    # Two spellings of a name can map to the same URL. Assign the search to the first one.
    first_model = F.min(struct("make", "first_row", "model"))
    return (
        searches.groupBy(*_LEAF_COLUMNS)
        .agg(first_model.alias("owner"))
        .select(
            *_LEAF_COLUMNS,
            (col("hits") > site.hit_limit).alias("overflow"),
            (col("hits") == UNKNOWN_HITS).alias("count_unknown"),
            "owner.make",
            "owner.model",
        )
    )


def probed_models(
    models: DataFrame, search_pages: DataFrame, site: SiteConfig = DEFAULT_SITE
) -> DataFrame:
    """Return each target model with the `run_id` of every run that probed its root search."""
    probes = search_pages.filter(~is_result_page()).select(*_SEARCH_KEYS).distinct()
    return join_skewed(probes, _build_root_searches(models, site), ["url"])


def overflow_report(leaves: DataFrame) -> DataFrame:
    """Return searches still over the hit limit after the last split, with make and model slugs."""
    searches = leaves.filter("overflow").select("make_slug", "model_slug", *FACETS)
    return searches.toDF(*OVERFLOW_COLUMNS)


def model_states(
    models: DataFrame, search_pages: DataFrame, site: SiteConfig = DEFAULT_SITE
) -> DataFrame:
    """Return each target model's latest known hit count and the `state` derived from it."""
    valid_probe = when(
        col("hits") != UNKNOWN_HITS, struct("fetch_id", "run_id", "hits")
    )
    probe_stats = (
        extract_hit_counts(search_pages)
        .groupBy("url")
        .agg(count("*").alias("n_probes"), F.max(valid_probe).alias("latest"))
    )
    state_sql = f"""
        CASE WHEN n_probes = 0 THEN 'never_probed'
             WHEN hits IS NULL THEN 'count_unknown'
             WHEN hits = 0 THEN 'no_hits'
             WHEN hits > {site.skip_above} THEN 'unknown_to_site'
             WHEN hits > {site.hit_limit} THEN 'split'
             ELSE 'one_search' END
    """
    return (
        _build_root_searches(models, site)
        .join(probe_stats, "url", "left")
        .fillna(0, "n_probes")
        .select(*MODEL_KEYS, "year_to", "n_probes", "latest.run_id", "latest.hits")
        .withColumn("state", expr(state_sql))
    )


def _build_root_searches(models: DataFrame, site: SiteConfig) -> DataFrame:
    null_facets = [
        "int(NULL) AS year",
        "string(NULL) AS body_type",
        "string(NULL) AS gear",
    ]
    return models.selectExpr("*", "0 AS level", *null_facets).withColumn(
        "url", build_search_url(site)
    )


def _select_first_model(roots: DataFrame, is_crawlable: Column) -> DataFrame:
    """Select the first model of each run's first make, preferring crawlable models."""
    value_columns = [column for column in roots.columns if column != "run_id"]
    sort_key = struct("make", ~is_crawlable, "first_row", "model")
    first_roots = roots.groupBy("run_id").agg(
        min_by(struct(*value_columns), sort_key).alias("root")
    )
    return first_roots.select("run_id", "root.*")


def _split_by_facet(
    searches: DataFrame,
    facet: str,
    values: Column,
    hit_counts: DataFrame,
    site: SiteConfig,
) -> DataFrame:
    """Split each search over the hit limit into one per `facet` value; leave the rest unchanged."""
    exceeds_limit = col("hits") > site.hit_limit
    return (
        searches.withColumn("level", col("level") + exceeds_limit.cast("int"))
        .withColumn(facet, explode(when(exceeds_limit, values).otherwise(array(facet))))
        .withColumn("url", build_search_url(site))
        .drop("hits")
        .join(hit_counts, _SEARCH_KEYS, "left")
        .fillna(UNKNOWN_HITS, "hits")
        .filter("hits != 0")
    )
