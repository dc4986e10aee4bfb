"""A monthly price index that holds the mix of models constant.

Log prices are regressed on model and month fixed effects. Demeaning by model removes the model
effects exactly (the Frisch-Waugh-Lovell theorem), so Spark reduces any number of offers and models
to one linear equation per calendar month.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, expr, inline, log, struct

from forecourt.functions.text import extract_year_month, format_utc_date
from forecourt.operators.offers import deduplicate_offers, normalize_offer_names
from forecourt.operators.taxonomy import MODEL_KEYS
from forecourt.session import materialise


def compute_monthly_index(offers: DataFrame) -> DataFrame:
    """Compute the monthly price index, with the first month as the base of 100.

    The index is null for months not connected to the base month by a chain of shared models.
    """
    month = extract_year_month(format_utc_date("listed_at")).alias("month")
    model_stats = materialise(
        deduplicate_offers(
            normalize_offer_names(offers).where("price > 0"),
            *MODEL_KEYS,
            month,
            "price",
        )
        .groupBy(*MODEL_KEYS, "month")
        .agg(count("*").alias("n"), F.sum(log("price")).alias("log_total"))
        .groupBy(*MODEL_KEYS)
        .agg(
            collect_list(struct("month", "n", "log_total")).alias("months"),
            (F.sum("log_total") / F.sum("n")).alias("model_mean"),
        )
        .drop(*MODEL_KEYS)
    )
    month_stats = (
        model_stats.select("model_mean", inline("months"))
        .groupBy("month")
        .agg(
            expr("sum(n) AS n_offers"),
            expr("sum(log_total - n * model_mean) AS excess"),
        )
        .toArrow()
        .sort_by("month")
    )
    overlaps = (
        model_stats.select("months")
        .mapInArrow(
            _compute_month_overlaps, "month string, other string, weight double"
        )
        .groupBy("month", "other")
        .agg(F.sum("weight").alias("weight"))
        .toArrow()
    )
    index = pa.array(
        100 * np.exp(_solve_month_effects(month_stats, overlaps)), from_pandas=True
    )
    return offers.sparkSession.createDataFrame(
        month_stats.drop_columns("excess").append_column("price_index", index)
    )


def _compute_month_overlaps(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield month-pair weights for each batch of models, from the Gram matrix of offer counts."""
    for batch in batches:
        model_months = batch["months"].flatten()
        months = model_months.field("month").dictionary_encode()
        counts = np.zeros((batch.num_rows, len(months.dictionary)))
        counts[pc.list_parent_indices(batch["months"]), months.indices] = (
            model_months.field("n")
        )
        gram = (counts / counts.sum(axis=1, keepdims=True)).T @ counts
        row_idx, col_idx = gram.nonzero()
        columns = [
            months.dictionary.take(row_idx),
            months.dictionary.take(col_idx),
            gram[row_idx, col_idx],
        ]
        yield pa.record_batch(columns, ["month", "other", "weight"])


def _solve_month_effects(month_stats: pa.Table, overlaps: pa.Table) -> np.ndarray:
    """Solve the normal equations with the base month fixed at 0; disconnected months get NaN."""
    n_months = month_stats.num_rows
    weights = np.zeros((n_months, n_months))
    row_idx, col_idx = (
        pc.index_in(overlaps[name], month_stats["month"]).to_numpy()
        for name in ("month", "other")
    )
    weights[row_idx, col_idx] = overlaps["weight"].to_numpy()

    connected = np.arange(n_months) == 0
    while (
        reachable := connected | weights[connected].any(axis=0)
    ).sum() > connected.sum():
        connected = reachable

    free_idx = np.flatnonzero(connected)[1:]
    normal_matrix = np.diag(month_stats["n_offers"].to_numpy()) - weights
    effects = np.where(connected, 0.0, np.nan)
    effects[free_idx] = np.linalg.solve(
        normal_matrix[np.ix_(free_idx, free_idx)],
        month_stats["excess"].to_numpy()[free_idx],
    )
    return effects
