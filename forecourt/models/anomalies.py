"""Score ads by deviation from their peer group to detect extraction errors and scams.

Each car model's statistics are shrunk towards make-level and market-level statistics, weighted by
ad count. Rare models rely mostly on their make, and common models mostly on their own data.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, year

from forecourt.operators.skew import join_skewed
from forecourt.session import materialise_as_table

# Transforms that make each measure roughly symmetric within a peer group.
_MEASURES = {
    "price": "log1p(price)",
    "mileage": "log(mileage + 10000)",
    "year": "double(year(registered))",
    "power": "log1p(kw)",
}

# Lower bound on each measure's spread, since a peer group may have zero variance.
_MIN_SPREADS = {"price": 0.1, "mileage": 0.3, "year": 3.5, "power": 0.1}

# Regression predictors per target. Other measures are conditioned on the car model only.
_PREDICTORS = {"price": ("year", "mileage", "power"), "mileage": ("year",)}

# Interquartile range of the standard normal distribution.
_NORMAL_IQR = 1.349

# Values with a larger absolute z-score are excluded from the regression as outliers.
_MAX_INLIER_Z_SCORE = 4

_PEER_GROUP_KEYS = ["make_key", "model_key"]


def compute_anomaly_scores(
    ads: DataFrame, threshold: float = 5.0, prior_weight: float = 3.0
) -> DataFrame:
    """Compute each ad's robust z-score per measure, overall `score` and `main_signal`.

    Price is conditioned on model, year, mileage and power; mileage on model and year. `seller_z` is
    the smoothed mean of the clipped `price_z` of the seller's other ads. Each unparseable value
    counts as a z-score of `threshold + 1`. The score is the L2 norm of these signals, scaled up by
    the share of the seller's other ads that exceed `threshold`. `prior_weight` is the pseudo-count,
    in ads, given to the parent level when smoothing.
    """
    output_columns = [
        "record_id",
        "seller_id",
        "make",
        "model",
        "price",
        "mileage",
        "year",
        "kw",
    ]
    features = materialise_as_table(
        ads.withColumn("year", year("registered")).selectExpr(
            *output_columns,
            "n_unreadable",
            "xxhash64(make) AS make_key",
            "xxhash64(model) AS model_key",
            *[f"{measure} AS {name}_z" for name, measure in _MEASURES.items()],
        )
    )
    standardised = _standardise(features, list(_MEASURES), prior_weight)
    residuals = _standardise(
        _compute_residuals(standardised, prior_weight), list(_PREDICTORS), prior_weight
    )

    signals = {name: f"{name}_z" for name in _MEASURES}
    signals["unreadable"] = f"sqrt(n_unreadable) * {threshold + 1}"
    scored = residuals.selectExpr(
        "*",
        f"int({_l2_norm_sql(signals.values())} > {threshold}) AS is_odd",
        f"greatest(least(coalesce(price_z, 0), {threshold}), -{threshold}) AS lean",
    )
    seller_stats = scored.groupBy("seller_id").agg(
        F.count("*").alias("n_ads"),
        F.sum("is_odd").alias("n_odd"),
        F.sum("lean").alias("leans"),
    )
    signals["seller"] = "seller_z"
    magnitudes = ", ".join(
        f"struct(abs({z}) AS size, '{name}' AS name)" for name, z in signals.items()
    )
    return (
        join_skewed(scored, seller_stats, ["seller_id"], "left")
        .selectExpr(
            *output_columns,
            *[f"{name}_z" for name in _MEASURES],
            "n_unreadable",
            f"coalesce((leans - lean) / (n_ads - 1 + {prior_weight}), 0) AS seller_z",
            "coalesce((n_odd - is_odd) / n_ads, 0) AS seller_odd_share",
        )
        .withColumn(
            "score", expr(f"{_l2_norm_sql(signals.values())} * (1 + seller_odd_share)")
        )
        .withColumn(
            "main_signal", expr(f"IF(score > 0, greatest({magnitudes}).name, NULL)")
        )
        .withColumn("is_suspicious", col("score") > threshold)
    )


def _l2_norm_sql(terms) -> str:
    return f"sqrt({' + '.join(f'coalesce(pow({term}, 2), 0)' for term in terms)})"


def _with_smoothed_statistics(
    df: DataFrame, statistics: Mapping[str, tuple[str, str]], prior_weight: float
) -> DataFrame:
    """Add each statistic, given as (aggregate, count) SQL, smoothed over model, make and market."""
    aggregates = [
        expr(f"struct({aggregate} AS value, {count} AS n) AS {name}")
        for name, (aggregate, count) in statistics.items()
    ]
    market_stats = df.agg(*aggregates).first()
    make_stats = df.groupBy("make_key").agg(*aggregates)
    group_stats = join_skewed(
        df.groupBy(*_PEER_GROUP_KEYS).agg(*aggregates),
        make_stats.select("make_key", struct(*statistics).alias("of_make")),
        ["make_key"],
    )
    smoothed_exprs = []
    for name in statistics:
        smoothed = f"{market_stats[name].value or 0.0!r}D"
        for level in (f"of_make.{name}", name):
            smoothed = f"((zeroifnull({level}.n * {level}.value) + {prior_weight} * {smoothed})"
            smoothed += f" / ({level}.n + {prior_weight}))"
        smoothed_exprs.append(f"{smoothed} AS {name}")
    return join_skewed(
        df, group_stats.selectExpr(*_PEER_GROUP_KEYS, *smoothed_exprs), _PEER_GROUP_KEYS
    )


def _standardise(
    df: DataFrame, measures: Sequence[str], prior_weight: float
) -> DataFrame:
    """Centre each `<name>_z` on its peer group median and scale by the IQR-based `<name>_spread`."""
    quartiles = {
        f"{name}_q{i}": (
            f"percentile_approx({name}_z, array(0.25, 0.5, 0.75), 1000)[{i}]",
            f"count({name}_z)",
        )
        for name in measures
        for i in range(3)
    }
    columns = {}
    for name in measures:
        spread = (
            f"greatest(({name}_q2 - {name}_q0) / {_NORMAL_IQR}, {_MIN_SPREADS[name]})"
        )
        columns[f"{name}_z"] = expr(f"({name}_z - {name}_q1) / {spread}")
        columns[f"{name}_spread"] = expr(spread)
    standardised = _with_smoothed_statistics(df, quartiles, prior_weight).withColumns(
        columns
    )
    return materialise_as_table(standardised.drop(*quartiles))


def _compute_residuals(df: DataFrame, prior_weight: float) -> DataFrame:
    """Replace each target measure with its residual from a ridge regression per peer group."""
    inliers = {
        name: f"IF(abs({name}_z) <= {_MAX_INLIER_Z_SCORE}, {name}_z, NULL)"
        for name in _MEASURES
    }
    covariances = {
        f"{a}_{b}": (f"covar_pop({x}, {y})", f"count({x} * {y})")
        for a, x in inliers.items()
        for b, y in inliers.items()
        if a <= b
    }

    def covariance_sql(a: str, b: str) -> str:
        return f"({a}_{a} * 1.02 + 0.01)" if a == b else f"{min(a, b)}_{max(a, b)}"

    residuals = {}
    for target, predictors in _PREDICTORS.items():
        matrix = [[covariance_sql(a, b) for b in predictors] for a in predictors]
        rhs = [covariance_sql(name, target) for name in predictors]
        # Solve the normal equations with Cramer's rule.
        numerator = " + ".join(
            f"zeroifnull({inliers[name]}) * {_determinant_sql([*matrix[:i], rhs, *matrix[i + 1 :]])}"
            for i, name in enumerate(predictors)
        )
        prediction = f"IF({_determinant_sql(matrix)} > 0, ({numerator}) / {_determinant_sql(matrix)}, 0)"
        residuals[f"{target}_z"] = expr(
            f"({target}_z - {prediction}) * {target}_spread"
        )
    residuals_df = _with_smoothed_statistics(df, covariances, prior_weight).withColumns(
        residuals
    )
    return materialise_as_table(residuals_df.drop(*covariances))


def _determinant_sql(matrix: list[list[str]]) -> str:
    if len(matrix) == 1:
        return matrix[0][0]
    terms = (
        f"{'+-'[i % 2]} {entry} * {_determinant_sql([row[:i] + row[i + 1 :] for row in matrix[1:]])}"
        for i, entry in enumerate(matrix[0])
    )
    return f"({' '.join(terms)})"
