"""Forecast the number of new offers for each model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, unix_micros, when

from forecourt.functions.text import to_utc_midnight
from forecourt.operators.offers import deduplicate_offers, normalize_offer_names
from forecourt.operators.taxonomy import MODEL_KEYS
from forecourt.session import materialise_with_metrics

_MICROSECONDS_PER_DAY = 86_400_000_000


def forecast_new_offers(
    offers: DataFrame, start: str, horizon_days: int = 28, half_life_days: float = 42
) -> DataFrame:
    """Return each model's `forecast` and offer counts for the periods before and from `start`.

    `start` is a UTC date. Total market volume is assumed to equal that of the previous period.
    A single model's count per period is mostly noise, so its market share is estimated from its
    full history, with weights that decay exponentially with age.
    """
    age_days = (
        unix_micros(to_utc_midnight(start)) - unix_micros("listed_at")
    ) / _MICROSECONDS_PER_DAY
    is_past = age_days > 0
    model_stats, totals = materialise_with_metrics(
        deduplicate_offers(normalize_offer_names(offers), *MODEL_KEYS, "listed_at")
        .groupBy(*MODEL_KEYS)
        .agg(
            count_if(is_past & (age_days <= horizon_days)).alias("n_previous"),
            count_if(~is_past & (age_days > -horizon_days)).alias("n_actual"),
            F.sum(when(is_past, F.pow(0.5, age_days / half_life_days))).alias("weight"),
        )
        .filter("weight IS NOT NULL"),
        n_previous=F.sum("n_previous"),
        weight=F.sum("weight"),
    )
    offers_per_weight = (
        totals["n_previous"] / totals["weight"] if totals["weight"] else 0.0
    )
    return model_stats.withColumn("forecast", col("weight") * offers_per_weight).drop(
        "weight"
    )


def compute_absolute_errors(forecasts: DataFrame) -> dict[str, float | None]:
    """Return the total absolute error of the forecasts and of a naive previous-period baseline."""
    errors = forecasts.selectExpr(
        "sum(abs(forecast - n_actual)) AS error",
        "double(sum(abs(n_previous - n_actual))) AS baseline_error",
    )
    return errors.first().asDict()
