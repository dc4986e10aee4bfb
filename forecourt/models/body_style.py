"""Naive Bayes classifier that predicts an ad's body style from its title, make and model.

Training is a count aggregation and scoring is a join, so neither the vocabulary nor the set of
styles has to fit on one machine.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, log, log1p

from forecourt.operators.skew import most_frequent, join_skewed
from forecourt.session import materialise_with_metrics

_WORDS_SQL = r"regexp_extract_all(lower({}), r'[\p{{L}}\p{{N}}]+', 0)"

# Titles repeat the make and model, so remove those words to avoid double-counting them.
_TOKENS_SQL = f"""
    array_append(
        array_except(
            {_WORDS_SQL.format("coalesce(ad_title, '')")},
            {_WORDS_SQL.format("concat_ws(' ', make_orig, model_orig)")}
        ),
        lower(concat_ws('|', '', trim(make_orig), trim(model_orig)))
    )
"""


def aggregate_ad_attributes(listings: DataFrame) -> DataFrame:
    """Aggregate listings to one row per ad, taking the minimum of each column the model uses."""
    columns = ["date_scraped", "ad_title", "make_orig", "model_orig", "bodystyle"]
    ads = listings.dropna(subset="record_id").groupBy("record_id")
    return ads.agg(*[F.min(column).alias(column) for column in columns])


def predict_styles(
    train_df: DataFrame, ads: DataFrame, smoothing: float = 1.0
) -> DataFrame:
    """Return `ads` with the `predicted` style and a `baseline`, the majority class in `train_df`.

    Each token gets a pseudo-count of `smoothing` ads, split across styles in proportion to their
    priors. Unseen (token, style) pairs then contribute nothing to the score, so only observed pairs
    need a weight.
    """
    style_counts, metrics = materialise_with_metrics(
        train_df.groupBy(col("bodystyle").alias("style")).agg(
            count("*").alias("n_ads")
        ),
        n_ads=F.sum("n_ads"),
        baseline=most_frequent("style", "n_ads"),
    )
    pseudo_count = smoothing * col("n_ads") / lit(metrics["n_ads"])
    token_counts = (
        train_df.selectExpr("bodystyle AS style", f"explode({_TOKENS_SQL}) AS token")
        .groupBy("token", "style")
        .agg(count("*").alias("n_seen"))
    )
    weight = log1p(col("n_seen") / pseudo_count)
    weights = join_skewed(token_counts, style_counts, ["style"]).withColumn(
        "weight", weight
    )
    # Round so that floating-point summation order cannot affect tie-breaking.
    score = F.round(log(F.max("n_ads")) + F.sum("weight"), 9)
    predictions = (
        join_skewed(
            ads.selectExpr("record_id", f"explode({_TOKENS_SQL}) AS token"),
            weights,
            ["token"],
        )
        .groupBy("record_id", "style")
        .agg(score.alias("score"))
        .groupBy("record_id")
        .agg(most_frequent("style", "score").alias("predicted"))
    )
    return (
        ads.join(predictions, "record_id", "left")
        .withColumn("baseline", lit(metrics["baseline"]).cast("string"))
        .withColumn("predicted", coalesce("predicted", "baseline"))
    )
