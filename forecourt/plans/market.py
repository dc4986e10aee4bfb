"""Market analysis jobs covering prices, sellers and vehicle entity resolution."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import identities, prices, sketches
from forecourt.operators.comparables import find_comparables
from forecourt.operators.detail_pages import extract_ad_features
from forecourt.operators.equipment import find_frequent_itemsets
from forecourt.operators.listings import get_latest_specifications
from forecourt.operators.price_index import compute_monthly_index
from forecourt.operators.twins import MatchTolerance, find_cross_seller_matches
from forecourt.sources.tables import read_all_ads, read_for_parsing, read_table


def model_year_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a price guide: count, range, median and mean by make, model and registration year."""
    return prices.build_price_guide(
        prices.price_observations(read_table(spark, data_dir, "listings"))
    )


def bargain_listings(
    spark: SparkSession,
    data_dir: str,
    min_peers: int = 5,
    max_median_ratio: float = 0.75,
) -> DataFrame:
    """Find the ads priced well below the median of their make, model and year."""
    observations_df = prices.price_observations(read_table(spark, data_dir, "listings"))
    return prices.find_bargains(observations_df, min_peers, max_median_ratio)


def comparable_offers(
    spark: SparkSession, data_dir: str, n_comparables: int = 5
) -> DataFrame:
    """Value each offer from its nearest neighbours by mileage with the same make, model and year."""
    return find_comparables(read_table(spark, data_dir, "offers"), n_comparables)


def monthly_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly price index adjusted for changes in the model mix."""
    return compute_monthly_index(read_table(spark, data_dir, "offers"))


def mileage_depreciation(
    spark: SparkSession, data_dir: str, min_offers: int = 10
) -> DataFrame:
    """Estimate the fraction of the asking price retained per 10,000 km for each model."""
    return prices.fit_depreciation(read_table(spark, data_dir, "offers"), min_offers)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each make's price deciles, used to split searches into similarly sized buckets."""
    return sketches.price_deciles(read_table(spark, data_dir, "offers"))


def heavy_sellers_and_models(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find the heavy-hitter sellers and models in the offer index, with approximate counts."""
    return sketches.find_heavy_hitters(read_table(spark, data_dir, "offers"), min_share)


def equipment_bundles(
    spark: SparkSession, data_dir: str, min_support: float = 0.05, min_ads: int = 10
) -> DataFrame:
    """Find frequent itemsets of equipment features across ads."""
    features_df = extract_ad_features(read_for_parsing(spark, data_dir, "detail_pages"))
    return find_frequent_itemsets(features_df, min_support, min_ads)


def seller_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every seller with its name, type, stock size and period of activity."""
    return identities.sellers(read_table(spark, data_dir, "listings"))


def seller_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group seller accounts by business, using shared phone numbers and dealer pages."""
    return identities.resolve_seller_groups(read_table(spark, data_dir, "listings"))


def source_model_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the site's catalogue of make and model IDs, with their most common names."""
    return identities.build_model_catalog(read_table(spark, data_dir, "listings"))


def relisted_vehicle_clusters(
    spark: SparkSession, data_dir: str, placeholder_threshold: int = 20
) -> DataFrame:
    """Cluster ads for the same vehicle relisted under new IDs."""
    return identities.find_relisted_vehicles(
        read_table(spark, data_dir, "listings"), placeholder_threshold
    )


def cross_seller_vehicle_matching(
    spark: SparkSession, data_dir: str, max_gap_km: int = 1000, max_gap_days: int = 30
) -> DataFrame:
    """Match vehicles across sellers by specification, mileage, colour and location.

    Includes broker ads if they are present in the data directory.
    """
    ads_df = get_latest_specifications(read_all_ads(spark, data_dir))
    return find_cross_seller_matches(ads_df, MatchTolerance(max_gap_km, max_gap_days))
