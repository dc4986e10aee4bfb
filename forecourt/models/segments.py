"""Market segments: k-means over standardised log price, year, mileage and power."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, exp, lit, log, stddev_pop

from forecourt.operators.offers import deduplicate_offers
from forecourt.session import materialise_with_metrics

_FEATURE_COLUMNS = ("log_price", "first_reg_year", "mileage", "kw")


def cluster_offers(offers: DataFrame, n_segments: int = 8, seed: int = 1) -> DataFrame:
    """Assign a zero-based `segment` to each offer with a positive price, year, mileage and power."""
    log_price = log("price").alias("log_price")
    points, stats = materialise_with_metrics(
        deduplicate_offers(
            offers.filter("price > 0"), log_price, *_FEATURE_COLUMNS[1:]
        ).dropna(),
        **{f"mean_{feature}": avg(feature) for feature in _FEATURE_COLUMNS},
        **{f"deviation_{feature}": stddev_pop(feature) for feature in _FEATURE_COLUMNS},
    )
    # K-means needs at least two distinct points.
    if not any(stats[f"deviation_{feature}"] for feature in _FEATURE_COLUMNS):
        return points.withColumn("segment", lit(0))
    scaled_features = [
        (col(feature) - stats[f"mean_{feature}"])
        / (stats[f"deviation_{feature}"] or 1.0)
        for feature in _FEATURE_COLUMNS
    ]
    points = points.withColumn("features", array_to_vector(array(*scaled_features)))
    k_means = KMeans(
        k=n_segments, seed=seed, maxIter=40, tol=0.02, predictionCol="segment"
    )
    return k_means.fit(points).transform(points).drop("features")


def compute_segment_centroids(segmented: DataFrame) -> DataFrame:
    """Return each segment's size and centroid, in euros, years, kilometres and kilowatts."""
    return segmented.groupBy("segment").agg(
        count("*").alias("n_offers"),
        exp(avg("log_price")).alias("price"),
        *[avg(feature).alias(feature) for feature in _FEATURE_COLUMNS[1:]],
    )
