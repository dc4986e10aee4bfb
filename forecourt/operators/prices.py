"""Asking price analysis: exact price guides, bargain detection and depreciation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    expr,
    log,
    nullifzero,
    regr_intercept,
    regr_slope,
    year,
)

from forecourt.functions.text import (
    normalize_name,
    parse_registration_date,
    parse_integer,
)
from forecourt.operators.offers import (
    deduplicate_offers,
    is_undamaged,
    normalize_offer_names,
)
from forecourt.operators.ordering import Ordering
from forecourt.operators.skew import join_skewed
from forecourt.operators.taxonomy import MODEL_KEYS
from forecourt.session import materialise

_PEER_GROUP_KEYS = [*MODEL_KEYS, "year"]


def price_observations(listings: DataFrame) -> DataFrame:
    """Return the distinct combinations of ad, make, model, year and positive price."""
    return (
        listings.select(
            "record_id",
            normalize_name("make_orig").alias("make"),
            normalize_name("model_orig").alias("model"),
            year(parse_registration_date("production_year")).alias("year"),
            nullifzero(parse_integer("price")).alias("price"),
        )
        .dropna()
        .distinct()
    )


def build_price_guide(observations: DataFrame) -> DataFrame:
    """Compute the count, range, exact median and mean of prices per make, model and year."""
    return _summarise_prices(_cumulative_price_counts(observations))


def find_bargains(
    observations: DataFrame, min_peers: int = 5, max_price_ratio: float = 0.75
) -> DataFrame:
    """Return observations priced at or below `max_price_ratio` times their peer group's median."""
    observations = materialise(observations)
    cumulative_counts = _cumulative_price_counts(observations)
    guide = _summarise_prices(cumulative_counts).filter(col("n_prices") >= min_peers)
    is_bargain = col("price") <= max_price_ratio * col("median_price")
    bargain_prices = join_skewed(cumulative_counts, guide, _PEER_GROUP_KEYS).filter(
        is_bargain
    )
    return join_skewed(
        observations, bargain_prices, [*_PEER_GROUP_KEYS, "price"]
    ).selectExpr(
        *observations.columns,
        "median_price",
        "n_prices AS n_peers",
        "running_total - n_at_price + 1 AS price_rank",
    )


def fit_depreciation(offers: DataFrame, min_offers: int = 10) -> DataFrame:
    """Fit a least-squares regression of log price on mileage (in 10,000 km units) per model."""
    valid_offers = normalize_offer_names(
        offers.filter("price > 0 AND mileage > 0").filter(is_undamaged())
    )
    log_price = log("price")
    mileage_10k = col("mileage") / 10_000
    return (
        deduplicate_offers(valid_offers, *MODEL_KEYS, "price", "mileage")
        .groupBy(*MODEL_KEYS)
        .agg(
            count("*").alias("n_offers"),
            exp(regr_intercept(log_price, mileage_10k)).alias("price_at_zero"),
            exp(regr_slope(log_price, mileage_10k)).alias("value_kept"),
            (F.min("mileage") < F.max("mileage")).alias("has_slope"),
        )
        .filter(col("has_slope") & (col("n_offers") >= min_offers))
        .drop("has_slope")
    )


def _cumulative_price_counts(observations: DataFrame) -> DataFrame:
    """Return the count and cumulative count of observations per price within each peer group."""
    counts = observations.groupBy(*_PEER_GROUP_KEYS, "price").agg(
        count("*").alias("n_at_price")
    )
    by_price = Ordering(_PEER_GROUP_KEYS, ["price"])
    return by_price.with_totals(by_price.sliced(counts), col("n_at_price"))


def _summarise_prices(cumulative_counts: DataFrame) -> DataFrame:
    lower_median = expr("min(price) FILTER (WHERE 2 * running_total >= group_total)")
    upper_median = expr("min(price) FILTER (WHERE 2 * running_total > group_total)")
    return cumulative_counts.groupBy(*_PEER_GROUP_KEYS).agg(
        F.sum("n_at_price").alias("n_prices"),
        F.min("price").alias("min_price"),
        ((lower_median + upper_median) / 2).alias("median_price"),
        expr("sum(double(price) * n_at_price) / sum(n_at_price) AS mean_price"),
        F.max("price").alias("max_price"),
    )
