"""Filtering the site's offer index and reconciling it with the taxonomy and the warehouse."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    levenshtein,
    lower,
    sequence,
    struct,
)

from forecourt.functions.text import to_utc_midnight
from forecourt.operators.records import flag_known
from forecourt.operators.skew import join_skewed
from forecourt.operators.taxonomy import MODEL_KEYS
from forecourt.settings import DEFAULT_SITE, SiteConfig


def normalize_offer_names(offers: DataFrame) -> DataFrame:
    """Lowercase make and model, dropping offers where either is null."""
    named_offers = offers.filter("make IS NOT NULL AND model IS NOT NULL")
    return named_offers.withColumns({name: lower(name) for name in MODEL_KEYS})


def deduplicate_offers(offers: DataFrame, *columns: str | Column) -> DataFrame:
    """Select `offer_id` and `columns` once per offer. Rows sharing an ID are exact duplicates."""
    return offers.select("offer_id", *columns).distinct()


def is_undamaged() -> Column:
    """Match offers where `damaged` is false or null, since searches exclude only known damage."""
    return ~col("damaged").eqNullSafe(True)


def filter_searchable_offers(
    offers: DataFrame, site: SiteConfig = DEFAULT_SITE
) -> DataFrame:
    """Return the offers with a make and model that pass the fixed search filters."""
    return normalize_offer_names(
        offers.filter((col("price") >= site.price_floor) & is_undamaged())
    )


def filter_wanted_offers(
    offers: DataFrame, models: DataFrame, site: SiteConfig = DEFAULT_SITE
) -> DataFrame:
    """Return the searchable offers for wanted models, registered up to each model's `year_to`."""
    matched_offers = join_skewed(
        filter_searchable_offers(offers, site), models, MODEL_KEYS
    )
    return matched_offers.filter("first_reg_year <= year_to")


def recall_by_model(
    offers: DataFrame,
    models: DataFrame,
    known_ids: DataFrame,
    listed_before: str,
    site: SiteConfig = DEFAULT_SITE,
) -> DataFrame:
    """Compute each wanted model's share of offers before the cutoff whose ad is in `known_ids`."""
    offers_before_cutoff = offers.filter(
        col("listed_at") < to_utc_midnight(listed_before)
    )
    wanted_offers = filter_wanted_offers(offers_before_cutoff, models, site)
    counts = (
        flag_known(
            deduplicate_offers(wanted_offers, *MODEL_KEYS, "record_id", "listed_at"),
            known_ids,
        )
        .groupBy(*MODEL_KEYS)
        .agg(
            expr("count(*) AS n_wanted"),
            expr("count_if(is_known) AS n_loaded"),
            expr("count_if(is_known) / count(*) AS recall"),
            expr("min(listed_at) FILTER (WHERE NOT is_known) AS oldest_missing"),
        )
    )
    return (
        models.select(*MODEL_KEYS)
        .join(counts, MODEL_KEYS, "left")
        .fillna(0, ["n_wanted", "n_loaded"])
    )


def find_taxonomy_gaps(
    offers: DataFrame,
    listed_models: DataFrame,
    wanted_models: DataFrame,
    site: SiteConfig = DEFAULT_SITE,
) -> DataFrame:
    """Find offered models that are missing from the taxonomy, and wanted models with no offers."""
    offer_counts = _count_offers_by_model(offers, site)
    count_columns = [
        column for column in offer_counts.columns if column not in MODEL_KEYS
    ]
    taxonomy = listed_models.join(wanted_models, MODEL_KEYS, "left").select(
        *MODEL_KEYS, isnotnull("year_to").alias("is_wanted")
    )
    gap = """
        CASE WHEN is_wanted IS NULL THEN 'not_in_taxonomy'
             WHEN is_wanted AND n_offers IS NULL THEN 'no_offers' END
    """
    return (
        offer_counts.join(taxonomy, MODEL_KEYS, "full")
        .select(*MODEL_KEYS, expr(gap).alias("gap"), *count_columns)
        .filter("gap IS NOT NULL")
        .fillna(0, count_columns)
    )


def find_closest_listed_models(
    offers: DataFrame, listed_models: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Fuzzy-match each unlisted model in `offers` to the closest listed model of the same make.

    Candidates are blocked by make and approximate name length, so the taxonomy bounds the number
    of comparisons per name. Each Levenshtein comparison stops at `max_distance` edits.
    """
    unlisted_models = _count_offers_by_model(offers, DEFAULT_SITE).join(
        listed_models, MODEL_KEYS, "left_anti"
    )
    length = F.length("model")
    candidates = listed_models.select(
        "make",
        col("model").alias("suggestion"),
        explode(sequence(length - max_distance, length + max_distance)).alias("length"),
    )
    best_matches = (
        join_skewed(
            unlisted_models.withColumn("length", length), candidates, ["make", "length"]
        )
        .withColumn("distance", levenshtein("model", "suggestion", max_distance))
        .filter("distance >= 0")
        .groupBy(*MODEL_KEYS)
        .agg(F.min(struct("distance", "suggestion")).alias("nearest"))
    )
    return unlisted_models.join(best_matches, MODEL_KEYS, "left").select(
        *MODEL_KEYS, "n_offers", "nearest.suggestion", "nearest.distance"
    )


def _count_offers_by_model(offers: DataFrame, site: SiteConfig) -> DataFrame:
    return (
        deduplicate_offers(normalize_offer_names(offers), *MODEL_KEYS, "price")
        .groupBy(*MODEL_KEYS)
        .agg(
            count("*").alias("n_offers"),
            count_if(col("price") >= site.price_floor).alias(
                f"n_from_{site.price_floor}"
            ),
        )
    )
