"""Split the offer index into searches that each stay within the site's hit limit."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    ceil,
    col,
    count_distinct,
    expr,
    least,
    lit,
    reverse,
    shiftright,
    struct,
    when,
    xxhash64,
)

from forecourt.functions.addresses import build_search_url
from forecourt.operators.offers import (
    deduplicate_offers,
    is_undamaged,
    filter_searchable_offers,
    filter_wanted_offers,
)
from forecourt.operators.ordering import Ordering
from forecourt.operators.skew import join_skewed
from forecourt.operators.taxonomy import FACETS, MODEL_KEYS
from forecourt.settings import DEFAULT_SITE, SiteConfig


def plan_facet_searches(
    offers: DataFrame, models: DataFrame, site: SiteConfig = DEFAULT_SITE
) -> DataFrame:
    """Plan searches that cover the target offers, splitting by facet only where necessary."""
    active_facets = {
        facet: when(col("level") >= level, col(facet))
        for level, facet in enumerate(FACETS, 1)
    }
    return (
        _classify_facet_cells(offers, models, site)
        .filter("fate = 'searched'")
        .withColumns(active_facets)
        .groupBy(*MODEL_KEYS, "level", *FACETS)
        .agg(F.sum("n_offers").alias("n_offers"))
        .join(models, MODEL_KEYS)
        .select(
            *MODEL_KEYS,
            "level",
            *FACETS,
            build_search_url(site).alias("url"),
            "n_offers",
            (col("n_offers") > site.hit_limit).alias("overflow"),
            "make_slug",
            "model_slug",
        )
    )


def compute_coverage(
    offers: DataFrame, models: DataFrame, site: SiteConfig = DEFAULT_SITE
) -> DataFrame:
    """Count the offers `plan_facet_searches` covers per target model, and missed offers by cause."""

    def sum_for_outcome(outcome: str, count: Column) -> Column:
        return F.sum(when(col("fate") == outcome, count))

    n_offers = col("n_offers")
    # Only a fully split search can overflow, and it corresponds to exactly one facet cell.
    n_reachable = least(n_offers, lit(site.hit_limit))
    counts = (
        _classify_facet_cells(offers, models, site)
        .groupBy(*MODEL_KEYS)
        .agg(
            F.sum(n_offers).alias("n_offers"),
            sum_for_outcome("skipped", n_offers).alias("n_skipped"),
            *[
                sum_for_outcome(outcome, n_offers).alias(outcome)
                for outcome in ("lost_year", "lost_body", "lost_gear")
            ],
            sum_for_outcome("searched", n_offers - n_reachable).alias("lost_overflow"),
            sum_for_outcome("searched", n_reachable).alias("n_reachable"),
        )
    )
    return models.select(*MODEL_KEYS).join(counts, MODEL_KEYS, "left").fillna(0)


def assign_shards(
    searches: DataFrame, n_shards: int, site: SiteConfig = DEFAULT_SITE
) -> DataFrame:
    """Assign searches to fetcher shards, each at most one search above the average load.

    Searches are ordered by URL hash to spread each model across shards, then the cumulative count
    of result pages is divided into equal ranges.
    """
    n_pages = least(ceil(col("n_offers") / site.page_size), lit(site.max_pages)).cast(
        "int"
    )
    workload = searches.select(*MODEL_KEYS, "url", n_pages.alias("n_pages"))
    ordering = Ordering([], [xxhash64("url"), "url", *MODEL_KEYS])
    return ordering.with_totals(ordering.sliced(workload), col("n_pages")).selectExpr(
        *workload.columns,
        f"int((running_total - n_pages) * {n_shards} DIV group_total) + 1 AS shard",
    )


def count_offers_by_price_band(
    offers: DataFrame,
    first_step: int,
    first_limit: int,
    last_limit: int,
    later_step: int = 1000,
    site: SiteConfig = DEFAULT_SITE,
) -> DataFrame:
    """Count distinct undamaged offers per price band.

    Bands are `first_step` wide up to `first_limit`, then `later_step` wide up to `last_limit`.
    The final band is open-ended.
    """
    if min(first_step, later_step) < 1 or not 0 <= first_limit <= last_limit:
        raise ValueError("steps must be positive and limits ascending")
    if first_limit % first_step:
        raise ValueError(
            f"the first limit {first_limit} is no multiple of the step {first_step}"
        )
    n_narrow = first_limit // first_step
    n_bounded = n_narrow + len(range(first_limit, last_limit, later_step))

    band_sql = f"""
        CASE WHEN price < {first_limit} THEN price DIV {first_step}
             WHEN price < {last_limit} THEN {n_narrow} + (price - {first_limit}) DIV {later_step}
             ELSE {n_bounded} END
    """
    counts = (
        offers.filter((col("price") >= 0) & is_undamaged())
        .groupBy(expr(band_sql).alias("band"))
        .agg(count_distinct("offer_id").alias("n_offers"))
    )

    def get_lower_bound(band: Column) -> Column:
        wide_start = least(
            first_limit + (band - n_narrow) * later_step, lit(last_limit)
        )
        return when(band < n_narrow, band * first_step).otherwise(wide_start)

    band = col("band")
    return (
        offers.sparkSession.range(n_bounded + 1)
        .toDF("band")
        .join(counts, "band", "left")
        .fillna(0)
        .select(
            get_lower_bound(band).alias("price_from"),
            when(band < n_bounded, get_lower_bound(band + 1) - 1).alias("price_to"),
            "n_offers",
            (col("n_offers") > site.hit_limit).alias("over_limit"),
        )
    )


def bisect_price_ranges(
    offers: DataFrame, site: SiteConfig = DEFAULT_SITE
) -> DataFrame:
    """Bisect each model's price range until every part is within the hit limit or a single price.

    Split points do not depend on the counts, so all ranges that could contain a price are computed
    up front. A single aggregation counts them all, avoiding one pass per depth.
    """
    price_counts = (
        deduplicate_offers(filter_searchable_offers(offers, site), *MODEL_KEYS, "price")
        .groupBy(*MODEL_KEYS, "price")
        .agg(F.count("*").alias("n_offers"))
    )
    root_ranges = price_counts.groupBy(*MODEL_KEYS).agg(
        struct(F.min("price").alias("low"), F.max("price").alias("high")).alias(
            "whole"
        ),
        (F.sum("n_offers") > site.hit_limit).alias("is_split"),
    )
    # The bit length of a range's width is the number of bisections needed to reach a single price.
    steps = expr(
        "array_repeat(0, IF(is_split, length(bin(whole.high - whole.low)), 0))"
    )
    initial_path = array("whole").cast("array<struct<low bigint, high bigint>>")
    ranges = (
        join_skewed(price_counts, root_ranges, MODEL_KEYS)
        .withColumn("path", reverse(aggregate(steps, initial_path, _bisect_step)))
        .selectExpr("*", "posexplode_outer(path) AS (depth, part)")
        .withColumn("parent", expr("get(path, depth - 1).low"))
        .groupBy(*MODEL_KEYS, "depth", "parent", "part.low", "part.high")
        .agg(F.sum("n_offers").alias("n_offers"))
    )
    parent_count = F.sum("n_offers").over(
        Window.partitionBy(*MODEL_KEYS, "depth", "parent")
    )
    return (
        ranges.withColumn(
            "is_reached", (col("depth") == 0) | (parent_count > site.hit_limit)
        )
        .withColumn("overflow", col("n_offers") > site.hit_limit)
        .filter("is_reached AND (NOT overflow OR low = high)")
        .selectExpr(
            *MODEL_KEYS,
            "low AS price_from",
            "high AS price_to",
            "depth",
            "n_offers",
            "overflow",
        )
    )


def _bisect_step(path: Column, _step: Column) -> Column:
    """Bisect `path[0]` and prepend the half containing `price`, unless it is a single price."""
    low, high = path[0]["low"], path[0]["high"]
    midpoint = low + shiftright(high - low, 1)
    lower = struct(low.alias("low"), midpoint.alias("high"))
    upper = struct((midpoint + 1).alias("low"), high.alias("high"))
    half = when(col("price") <= midpoint, lower).otherwise(upper)
    return when(low == high, path).otherwise(array_prepend(path, half))


def _classify_facet_cells(
    offers: DataFrame, models: DataFrame, site: SiteConfig
) -> DataFrame:
    """Count offers per model, year, body type and gear, adding split `level` and outcome (`fate`).

    Unsearchable facet values are grouped as null. This limits each model to a few thousand cells
    regardless of its offer count, which keeps the window partitions small.
    """
    year, body_type, gear = map(col, ["first_reg_year", "body_type", "gear"])
    cells = (
        deduplicate_offers(
            filter_wanted_offers(offers, models, site),
            *MODEL_KEYS,
            when(year >= site.first_year, year).alias("year"),
            when(body_type.isin(*site.body_types), body_type).alias("body_type"),
            when(gear.isin(*site.gears), gear).alias("gear"),
        )
        .groupBy(*MODEL_KEYS, *FACETS)
        .agg(F.count("*").alias("n_offers"))
    )
    hits_by_level = {
        f"hits_{level}": F.sum("n_offers").over(
            Window.partitionBy(*MODEL_KEYS, *FACETS[:level])
        )
        for level in range(len(FACETS))
    }
    level_sql = " + ".join(f"int({name} > {site.hit_limit})" for name in hits_by_level)
    outcome_sql = f"""
        CASE WHEN hits_0 > {site.skip_above} THEN 'skipped'
             WHEN level >= 1 AND year IS NULL THEN 'lost_year'
             WHEN level >= 2 AND body_type IS NULL THEN 'lost_body'
             WHEN level >= 3 AND gear IS NULL THEN 'lost_gear'
             ELSE 'searched' END
    """
    cells_with_level = cells.withColumns(hits_by_level).withColumn(
        "level", expr(level_sql)
    )
    return cells_with_level.withColumn("fate", expr(outcome_sql))
