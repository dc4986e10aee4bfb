"""Estimate a car's asking price.

Log price is modelled as a group intercept (`level`) for the car's model plus a linear function of
its age, mileage, power, condition and listing date. Group intercepts are stored in a table rather
than as coefficients, so the number of models is not limited by one machine's compute or memory.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, log, percentile_approx

from forecourt.operators.skew import join_skewed
from forecourt.operators.taxonomy import MODEL_KEYS
from forecourt.session import materialise_with_metrics
from forecourt.settings import DEFAULT_SITE
from forecourt.sources import outputs, storage

# Prior weight, in offers, used to shrink a make's or model's intercept towards its parent's.
_PRIOR_OFFERS = 0.5

# Cap the log price so that extreme feature values cannot overflow a price column.
_MAX_LOG_PRICE = 43.0

_LEVELS_SCHEMA = "make string, model string, level double"


def _build_regression_terms() -> dict[str, str]:
    """Build the SQL for each regression term. Nulls are imputed as 0, with missing-value flags."""
    terms = {
        "listed": "(unix_seconds(listed_at) - 1.7e9) / 3e7",
        "damaged": "damaged",
        "mileage": "least(greatest(mileage, 0), 1e6) / 1e5",
        "power": "ln(greatest(kw, 1))",
    }
    for column in ("first_reg_year", "mileage", "kw"):
        terms[f"no_{column}"] = f"{column} IS NULL"
    # Price is not monotonic in age, so use a piecewise linear fit with a knot at each decade.
    for decade in range(1930, 2021, 10):
        terms[f"after_{decade}"] = (
            f"greatest(double(first_reg_year) - {decade}, 0) / 10"
        )
    for i, body_type in enumerate(DEFAULT_SITE.body_types):
        terms[f"body_{i}"] = f"lower(body_type) = '{body_type.lower()}'"
    for gear in DEFAULT_SITE.gears:
        terms[f"gear_{gear}"] = f"upper(gear) = '{gear}'"
    return {name: f"coalesce(double({term}), 0D)" for name, term in terms.items()}


_TERMS = _build_regression_terms()


@dataclass(frozen=True)
class PriceModel:
    """Log-linear price model with group intercepts by make and model.

    `weights` holds the coefficient of each term and the global `intercept`. `levels` holds the
    group intercepts; a row with a null model is the intercept for its make.
    """

    weights: dict[str, float | None]
    levels: DataFrame

    @classmethod
    def fit(cls, offers: DataFrame) -> "PriceModel":
        """Fit on deduplicated offers with a positive price. Empty input yields null estimates.

        The weights are fitted on values centred on each model's means, which eliminates the group
        intercepts from the regression exactly. Those are then estimated from the residuals.
        """
        value_exprs = ["ln(price)", *_TERMS.values()]
        examples = _with_model_keys(offers).selectExpr(
            *MODEL_KEYS, f"array({', '.join(value_exprs)}) AS own"
        )
        means_sql = ", ".join(f"avg(own[{i}])" for i in range(len(value_exprs)))
        model_stats, metrics = materialise_with_metrics(
            examples.groupBy(*MODEL_KEYS).agg(
                expr(f"array({means_sql}) AS means"), count("*").alias("n_offers")
            ),
            n_models=count("*"),
        )
        weights = dict.fromkeys(_TERMS, 0.0)
        if metrics["n_models"]:
            weights = _fit_weights(join_skewed(examples, model_stats, MODEL_KEYS))

        fitted_sql = _weighted_sum_sql(
            weights, (f"means[{i}]" for i in range(1, len(value_exprs)))
        )
        residuals = model_stats.selectExpr(
            *MODEL_KEYS, "n_offers", f"means[0] - ({fitted_sql}) AS rest"
        )
        intercept = residuals.selectExpr(
            "sum(rest * n_offers) / sum(n_offers)"
        ).first()[0]
        levels = _fit_group_intercepts(
            residuals.withColumn("rest", col("rest") - intercept)
        )
        return cls(weights | {"intercept": intercept}, levels)

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "PriceModel":
        """Load the latest model version saved at `root`."""
        version_path = outputs.current_version_path(spark, root)
        weights = spark.read.parquet(f"{version_path}/weights").first().asDict()
        return cls(
            weights, spark.read.schema(_LEVELS_SCHEMA).parquet(f"{version_path}/levels")
        )

    def save(self, root: str) -> None:
        """Save the model as the next version at `root`."""
        spark = self.levels.sparkSession

        def write_version(version_path: str) -> None:
            outputs.build_metrics_row(spark, self.weights).write.parquet(
                f"{version_path}/weights"
            )
            self.levels.write.parquet(f"{version_path}/levels")

        storage.commit_next(spark, root, write_version)

    def estimate(self, offers: DataFrame, *keep: str) -> DataFrame:
        """Return the `keep` columns and a price `estimate`. Unseen models use their make's intercept."""
        make_levels = self.levels.filter("model IS NULL").selectExpr(
            "make", "level AS make_level"
        )
        with_model_levels = join_skewed(
            _with_model_keys(offers), self.levels, MODEL_KEYS, "left"
        )
        log_price_offset = expr(
            f"coalesce(level, make_level, 0D) + {_weighted_sum_sql(self.weights, _TERMS.values())}"
        )
        clamped_sql = f"least(greatest(log_price, 0D), {_MAX_LOG_PRICE}D)"
        return (
            join_skewed(with_model_levels, make_levels, ["make"], "left")
            .withColumn("log_price", log_price_offset + self.weights["intercept"])
            .selectExpr(*keep, f"nvl2(log_price, exp({clamped_sql}), NULL) AS estimate")
        )


def log_error_aggregates(training: DataFrame) -> dict[str, Column]:
    """Build mean absolute log error aggregates for `estimate` and the median training price."""
    median = training.agg(percentile_approx("price", 0.5)).first()[0]
    predictions = {"error": col("estimate"), "baseline_error": lit(median)}
    return {
        name: avg(F.abs(log(pred) - log("price"))) for name, pred in predictions.items()
    }


def _with_model_keys(offers: DataFrame) -> DataFrame:
    """Lowercase the model keys. Nulls become empty strings, which get their own group intercept."""
    return offers.withColumns(
        {name: expr(f"coalesce(lower({name}), '')") for name in MODEL_KEYS}
    )


def _fit_weights(examples: DataFrame) -> dict[str, float]:
    label, *features = (f"own[{i}] - means[{i}]" for i in range(len(_TERMS) + 1))
    centred = examples.select(
        expr(label).alias("label"),
        array_to_vector(expr(f"array({', '.join(features)})")).alias("features"),
    )
    regression = LinearRegression(solver="normal", regParam=1e-4, standardization=False)
    return dict(zip(_TERMS, regression.fit(centred).coefficients.toArray().tolist()))


def _weighted_sum_sql(weights: dict[str, float | None], terms: Iterable[str]) -> str:
    return " + ".join(
        f"{weights[name]:.17e}D * {term}" for name, term in zip(_TERMS, terms)
    )


def _fit_group_intercepts(residuals: DataFrame) -> DataFrame:
    """Estimate model and make intercepts from residuals (`rest`), shrinking each towards its parent."""
    make_levels = residuals.groupBy("make").agg(
        expr(f"sum(rest * n_offers) / (sum(n_offers) + {_PRIOR_OFFERS}) AS level")
    )
    level_sql = f"(rest * n_offers + level * {_PRIOR_OFFERS}) / (n_offers + {_PRIOR_OFFERS}) AS level"
    model_levels = join_skewed(residuals, make_levels, ["make"]).selectExpr(
        *MODEL_KEYS, level_sql
    )
    return model_levels.unionByName(make_levels, allowMissingColumns=True)
