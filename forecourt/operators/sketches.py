"""Approximate aggregations for large tables: distinct counts, deciles and heavy hitters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lower,
    percentile_approx,
    posexplode_outer,
    when,
    xxhash64,
)

from forecourt.functions.text import normalize_name, extract_year_month
from forecourt.operators.offers import deduplicate_offers

# 2^14 registers give a standard error of 0.8 percent.
_HLL_BITS = 14

# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def build_distinct_sketches(listings: DataFrame) -> DataFrame:
    """Return the row count and HyperLogLog sketches of ads and sellers per make and month."""

    def build_sketch(column: str) -> Column:
        # Hash the values first, because HLL sketches ignore empty strings.
        return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), _HLL_BITS)

    return (
        listings.filter("make_orig IS NOT NULL")
        .groupBy(
            normalize_name("make_orig").alias("make"),
            extract_year_month("date_scraped").alias("month"),
        )
        .agg(
            count("*").alias("n_rows"),
            build_sketch("record_id").alias("ads"),
            build_sketch("seller_id").alias("sellers"),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ads and sellers per make and month, with totals labelled 'ALL'.

    `sketches` is the output of `build_distinct_sketches`.
    """
    return (
        sketches.cube("make", "month")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("ads")).alias("approx_ads"),
            hll_sketch_estimate(hll_union_agg("sellers")).alias("approx_sellers"),
        )
        .fillna("ALL", ["make", "month"])
    )


def price_deciles(offers: DataFrame) -> DataFrame:
    """Return the nine approximate price decile boundaries for each make."""
    priced_offers = offers.filter("make IS NOT NULL AND price > 0")
    deciles = percentile_approx(
        "price", [n / 10 for n in range(1, 10)], _QUANTILE_ACCURACY
    )
    return (
        deduplicate_offers(priced_offers, lower("make").alias("make"), "price")
        .groupBy("make")
        .agg(count("*").alias("n_offers"), deciles.alias("limits"))
        .select(
            "make", "n_offers", posexplode_outer("limits").alias("index", "price_limit")
        )
        .selectExpr("make", "index + 1 AS decile", "n_offers", "price_limit")
    )


def find_heavy_hitters(offers: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find all sellers and models in at least `min_share` of the rows, and none below half that.

    Each task keeps a fixed-size frequent-items sketch, so the long tail of values is never
    shuffled. The sketch error is below `min_share / 5`, and the filter threshold lies between
    `min_share / 2` and `min_share`.
    """
    n_tracked = int(20 / min_share)
    items = offers.selectExpr(
        "spark_partition_id() % 1024 AS bucket",
        "string(seller_id) AS seller",
        "lower(make) || '|' || lower(model) AS model",
    ).unpivot("bucket", ["seller", "model"], "kind", "name")
    # Merge sketches in two stages so that no single task reads a sketch from every other task.
    return (
        items.groupBy("kind", "bucket")
        .agg(
            expr(f"approx_top_k_accumulate(name, {n_tracked}) AS sketch"),
            expr("count(*) AS n_rows"),
        )
        .groupBy("kind")
        .agg(
            expr(f"approx_top_k_combine(sketch, {n_tracked}) AS sketch"),
            expr("sum(n_rows) AS n_rows"),
        )
        .selectExpr(
            "kind",
            "n_rows",
            f"inline(approx_top_k_estimate(sketch, {n_tracked})) AS (name, approx_rows)",
        )
        .filter(
            isnotnull("name") & (col("approx_rows") >= 0.75 * min_share * col("n_rows"))
        )
        .drop("n_rows")
    )
