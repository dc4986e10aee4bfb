"""Machine learning jobs on market data. Predictive models are evaluated on a time-based holdout."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull

from forecourt.functions.text import to_utc_midnight
from forecourt.models import anomalies, body_style, fair_price, segments, supply
from forecourt.operators.listings import get_latest_specifications
from forecourt.session import materialise, materialise_with_metrics
from forecourt.sources import outputs
from forecourt.sources.storage import output_folder
from forecourt.sources.tables import read_all_ads, read_table


def price_estimate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_before: str = "2024-03-01",
) -> DataFrame:
    """Train a price model on earlier offers and score later ones. Writes `model` and `errors`."""
    out_dir = output_folder(spark, out_dir, "price_estimate")
    offers_df = read_table(spark, data_dir, "offers").drop(
        "record_id", "seller_id", "country"
    )
    offers_df = materialise(offers_df.distinct())
    is_before_cutoff = col("listed_at") < to_utc_midnight(train_before)
    train_df = offers_df.filter(is_before_cutoff & (col("price") > 0))

    fair_price.PriceModel.fit(train_df).save(f"{out_dir}/model")
    model = fair_price.PriceModel.load(spark, f"{out_dir}/model")
    estimates_df, error_metrics = materialise_with_metrics(
        model.estimate(offers_df.filter(~is_before_cutoff), "offer_id", "price"),
        **fair_price.log_error_aggregates(train_df),
    )
    outputs.report_metrics(spark, f"{out_dir}/errors", error_metrics)
    return estimates_df


def bodystyle_prediction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_before: str = "2024-01-01",
) -> DataFrame:
    """Predict the body style of holdout ads and unlabelled ads. Writes `accuracy`."""
    out_dir = output_folder(spark, out_dir, "bodystyle_prediction")
    ads_df = materialise(
        body_style.aggregate_ad_attributes(read_table(spark, data_dir, "listings"))
    )
    is_train = isnotnull("bodystyle") & (col("date_scraped") < train_before)
    predictions_df, accuracy_metrics = materialise_with_metrics(
        body_style.predict_styles(ads_df.filter(is_train), ads_df.filter(~is_train)),
        accuracy=expr("avg(int(predicted = bodystyle))"),
        baseline_accuracy=expr("avg(int(baseline = bodystyle))"),
    )
    outputs.report_metrics(spark, f"{out_dir}/accuracy", accuracy_metrics)
    return predictions_df.select("record_id", "bodystyle", "predicted")


def market_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_segments: int = 8
) -> DataFrame:
    """Cluster offers into segments by price, age, mileage and power. Writes `centres`."""
    out_dir = output_folder(spark, out_dir, "market_segments")
    segmented_df = segments.cluster_offers(
        read_table(spark, data_dir, "offers"), n_segments
    )
    outputs.overwrite_table(
        segments.compute_segment_centroids(segmented_df), f"{out_dir}/centres"
    )
    return segmented_df.select("offer_id", "segment")


def new_offer_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start_date: str = "2024-04-01",
) -> DataFrame:
    """Forecast four weeks of new offers per model for crawl scheduling. Writes `errors`."""
    out_dir = output_folder(spark, out_dir, "new_offer_forecast")
    forecasts_df = supply.forecast_new_offers(
        read_table(spark, data_dir, "offers"), start_date
    )
    outputs.report_metrics(
        spark, f"{out_dir}/errors", supply.compute_absolute_errors(forecasts_df)
    )
    return forecasts_df


def suspicious_listing_scores(
    spark: SparkSession, data_dir: str, threshold: float = 5.0, prior_ads: float = 3.0
) -> DataFrame:
    """Compute an anomaly score for each ad from its price, mileage, year, power and seller.

    Includes broker ads if they are present in the data directory.
    """
    ads_df = get_latest_specifications(read_all_ads(spark, data_dir))
    return anomalies.compute_anomaly_scores(ads_df, threshold, prior_ads)
