"""Resample sources to target shares of the total word count using entropy balancing.

Each document gets a sampling rate, its expected number of copies in the output. Among rates that
meet each source's target word count without exceeding `max_copies`, entropy balancing picks those
closest to 1 in relative entropy (Hainmueller, Political Analysis, 2012). The solution is an
exponential tilt,

    rate = min(max_copies, exp(tilt * size)),

with one Lagrange multiplier `tilt` per source. The tilts minimise a convex dual, and each Newton
step computes its gradient and curvature in one aggregation. Long documents are dropped first when
downsampling and repeated first when upsampling, which affects the fewest documents.

Rates are rounded to integer copy counts by Pareto sampling (Rosén, 1997) that stops at the target,
so each source is within half a document of its target. Results are deterministic regardless of
partitioning.

`size` is the word count. Texts without words, including nulls, have size 0 and are included once.
A null source is treated as a separate source. Duplicate rows and rows with a null ID each count as
a document. Other columns are ignored.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from forecourt.llm.expressions import WORD_PATTERN, null_to_empty
from forecourt.llm.frames import (
    broadcast_if_small,
    document_key,
    join_sparse,
    create_literal_df,
    stored,
)
from forecourt.operators.ordering import Ordering
from forecourt.operators.skew import join_skewed

# A transform that adds a `weight` column to a DataFrame with one row per `source`.
Weights = Callable[[DataFrame], DataFrame]

_TOLERANCE = 1e-6
_MAX_STEPS = 100
_COPY_BLOCK = 1 << 16


def named_weights(weights: Mapping[str | None, float]) -> Weights:
    """Return a transform that assigns weights by source name. Unlisted sources get no weight."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        weights_df = create_literal_df(
            sources.sparkSession, weights.items(), "name string, weight double"
        )
        return sources.join(weights_df, col("source").eqNullSafe(col("name")), "left")

    return assign_weights


def cycling_weights(pattern: Sequence[float]) -> Weights:
    """Return a transform that cycles `pattern` over sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        by_name = Ordering(["all"], [asc_nulls_last("source")])
        ranked_sources = by_name.numbered(sources.withColumn("all", lit(0)), "place")
        index = ((col("place") - 1) % len(pattern)).cast("int")
        return ranked_sources.withColumn(
            "weight", get(lit([*map(float, pattern)]), index)
        )

    return assign_weights


def plan_mix(documents: DataFrame, weights: Weights, max_copies: int = 3) -> DataFrame:
    """Return the sampling plan for each input row.

    The columns are `doc_id`, `size`, `source_size`, `target`, `taken`, `source`, `rate` and
    `copies`.
    """
    rows = _replicate_rows(
        _build_sampling_plan(documents, weights, max_copies), "n_rows"
    )
    copies_per_row = expr("int(n_copies DIV n_rows + int(copy <= n_copies % n_rows))")
    return rows.withColumn("copies", copies_per_row).selectExpr(
        "unit.key.doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "unit.source",
        "rate",
        "copies",
    )


def mix_sources(
    documents: DataFrame, weights: Weights, max_copies: int = 3
) -> DataFrame:
    """Resample `documents` according to `plan_mix`, preserving all columns.

    A row's copy count is derived from its source's tilt and sampling cutoff, so texts are
    replicated within their input partition. Only rows duplicated on ID, text and source are
    shuffled, with one row representing each set of duplicates.
    """
    source_cols = ["group", "target", "tilt"]
    plan = _build_sampling_plan(documents, weights, max_copies)
    plan = stored(plan.select(*source_cols, "unit", "lot", "won", "n_rows", "n_copies"))
    cutoff = F.max(when(col("won"), _sampling_sort_key())).alias("last")
    rules = stored(plan.groupBy(*source_cols).agg(cutoff))
    rules = broadcast_if_small(rules, rules.count())
    duplicates = plan.filter("n_rows > 1").selectExpr("unit AS key", "n_copies")
    if not (n_duplicates := duplicates.count()):
        return _resample_by_rule(documents, rules, max_copies)
    rows = documents.select(_sampling_key().alias("key"), struct("*").alias("row"))
    unique_rows = join_sparse(rows, duplicates, n_duplicates, "left_anti").select(
        "row.*"
    )
    deduplicated = join_sparse(
        rows, duplicates.filter("n_copies > 0"), n_duplicates
    ).dropDuplicates(["key"])
    copies = _replicate_rows(deduplicated, "n_copies").select("row.*")
    return _resample_by_rule(unique_rows, rules, max_copies).union(copies)


def with_targets(sources: DataFrame, max_copies: int) -> DataFrame:
    """Add each source's `target` word count, based on its `source_size` and `weight`.

    The total word count is allocated in proportion to weight. Each target is capped at
    `max_copies * source_size`, and the excess is redistributed to the remaining sources.
    """
    weight = greatest("weight", lit(0.0))
    capacity = max_copies * col("source_size")
    target, prev_n_capped = lit(0.0), -1
    while True:
        is_capped = target >= capacity
        budget, uncapped_weight, n_capped = sources.agg(
            F.sum(col("source_size") - when(is_capped, capacity).otherwise(0)),
            F.sum(when(~is_capped, weight)),
            count_if(is_capped),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", target)
        target = least(weight * budget / uncapped_weight, capacity.cast("double"))
        prev_n_capped = n_capped


def _sampling_key() -> Column:
    return struct(document_key().alias("key"), "source")


def _with_word_counts(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    # Wrap the source in a struct to make it a null-safe join key.
    size = (
        regexp_count(null_to_empty("text"), lit(WORD_PATTERN))
        .cast("long")
        .alias("size")
    )
    return documents.select(
        _sampling_key().alias("unit"),
        struct("source").alias("group"),
        size,
        *extra_cols,
    )


def _resample_by_rule(
    documents: DataFrame, rules: DataFrame, max_copies: int
) -> DataFrame:
    """Resample rows without duplicates using their source's `tilt` and sampling cutoff (`last`)."""
    rows = join_skewed(
        _with_word_counts(documents, struct("*").alias("row")), rules, ["group"]
    )
    prioritised = rows.withColumn("rate", _sampling_rate(max_copies)).withColumn(
        "lot", _sampling_priority(col("rate"))
    )
    has_extra_copy = (_sampling_sort_key() <= col("last")) & (
        _extra_copy_words(max_copies) > 0
    )
    n_copies = floor("rate").cast("int") + when(has_extra_copy, 1).otherwise(0)
    return prioritised.select("row", explode(array_repeat(lit(0), n_copies))).select(
        "row.*"
    )


def _replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row `count_col` times, numbering the copies in `copy`.

    Rows are exploded in blocks so that a large count does not produce one oversized array.
    """
    blocks = df.withColumn(
        "copy", expr(f"explode(sequence(1L, {count_col}, {_COPY_BLOCK}L))")
    )
    explode_block_sql = (
        f"explode(sequence(copy, least(copy + {_COPY_BLOCK - 1}, {count_col})))"
    )
    return blocks.withColumn("copy", expr(explode_block_sql))


def _build_sampling_plan(
    documents: DataFrame, weights: Weights, max_copies: int
) -> DataFrame:
    """Compute the `rate` and total `n_copies` for each sampling `unit` of `n_rows` equal rows."""
    word_counts = _with_word_counts(documents)
    units = stored(
        word_counts.groupBy(*word_counts.columns).agg(count("*").alias("n_rows"))
    )
    histogram = stored(
        units.groupBy("group", "size").agg(expr("sum(n_rows * size) AS words"))
    )
    sources = histogram.groupBy("group").agg(
        expr("sum(words) AS source_size"),
        expr("min(nullif(size, 0)) AS smallest"),
        expr("max(size) AS largest"),
        expr("double(sum(CAST(words AS decimal(20)) * size)) AS squares"),
    )
    sources = stored(weights(stored(sources.select("*", "group.source"))))
    n_sources = sources.count()

    def join_on_source(df: DataFrame, source_stats: DataFrame) -> DataFrame:
        return join_skewed(df, broadcast_if_small(source_stats, n_sources), ["group"])

    duals = _initialise_tilt(with_targets(sources, max_copies), max_copies)
    for _ in range(_MAX_STEPS):
        if duals.filter("low < high").isEmpty():
            unit_rates = join_on_source(units, duals).withColumn(
                "rate", _sampling_rate(max_copies)
            )
            guaranteed_words = expr("sum(size * floor(n_rows * rate)) AS certain")
            return _round_copies(
                join_on_source(
                    unit_rates, unit_rates.groupBy("group").agg(guaranteed_words)
                ),
                max_copies,
            )
        duals = stored(
            _newton_step(join_on_source(histogram, duals), duals.columns, max_copies)
        )
    raise ArithmeticError(f"the tilts did not converge in {_MAX_STEPS} steps")


def _sampling_rate(max_copies: int) -> Column:
    return expr(
        f"IF(target = 0 AND size > 0, 0D, least(exp(tilt * size), {max_copies}D))"
    )


def _initialise_tilt(sources: DataFrame, max_copies: int) -> DataFrame:
    """Estimate each source's initial `tilt` and its bounds, `low` and `high`.

    The estimate is exact when all texts in the source have the same word count.
    """
    tilts_sql = f"""
        CASE WHEN target = 0 THEN array_repeat(0D, 3)
             WHEN target = {max_copies} * source_size
                 THEN array_repeat({math.log(max_copies + 1)!r}D / smallest, 3)
             ELSE sort_array(transform(
                 array(smallest, squares / source_size, largest),
                 size -> ln(target / source_size) / size
             )) END
    """
    tilt_exprs = (
        f"({tilts_sql})[{i}] AS {name}"
        for i, name in enumerate(("low", "tilt", "high"))
    )
    return sources.selectExpr("group", "source_size", "target", *tilt_exprs)


def _newton_step(
    histogram: DataFrame, columns: Sequence[str], max_copies: int
) -> DataFrame:
    """Take one Newton step on the dual, whose Hessian is diagonal because sources are disjoint.

    The step uses the log of the expected word count, which is nearly linear in the tilt. It falls
    back to bisection if it would leave the bounds. A converged source has `low = high`.
    """
    expected_words = col("words") * _sampling_rate(max_copies)
    curvature_term = when(
        _sampling_rate(max_copies) < max_copies, expected_words * col("size")
    )
    # Sum as decimals so the result does not depend on summation order.
    expected, curvature = (
        F.sum(x.cast("decimal(38, 9)")).cast("double")
        for x in (expected_words, curvature_term)
    )
    converged_sql = f"low = high OR abs(expected - target) <= {_TOLERANCE} * target"
    return (
        histogram.groupBy(*columns)
        .agg(expected.alias("expected"), curvature.alias("curvature"))
        .withColumns(
            {
                "low": expr(f"IF({converged_sql} OR expected < target, tilt, low)"),
                "high": expr(f"IF({converged_sql} OR expected > target, tilt, high)"),
                "tilt": expr(
                    "tilt + ln(try_divide(target, expected)) * try_divide(expected, curvature)"
                ),
            }
        )
        .withColumn(
            "tilt", expr("IF(low < tilt AND tilt < high, tilt, (low + high) / 2)")
        )
        .select(*columns)
    )


def _sampling_priority(expected_copies: Column) -> Column:
    """Return a unit's Pareto sampling priority.

    Units with a larger fractional part of `expected_copies` tend to sort earlier.
    """
    fraction = expected_copies - floor(expected_copies)
    uniform = (shiftrightunsigned(xxhash64("unit"), 12) + 0.5) / 2.0**52
    return 0 - fraction / (1 - fraction) * (1 - uniform) / uniform


def _sampling_sort_key() -> Column:
    return struct("lot", "unit")


def _extra_copy_words(max_copies: int) -> Column:
    """Return the word count added by one extra copy of a unit, or 0 if its rate is capped."""
    return expr(f"IF(rate < {max_copies}, size, 0)")


def _round_copies(unit_rates: DataFrame, max_copies: int) -> DataFrame:
    """Add `n_copies`: the floor of the expected copies, plus one if the unit is sampled (`won`)."""
    expected_copies = col("n_rows") * col("rate")
    extra_words = _extra_copy_words(max_copies)
    ordering = Ordering(["group"], ["lot", "unit"])
    running_totals = ordering.with_totals(
        ordering.sliced(
            unit_rates.withColumn("lot", _sampling_priority(expected_copies))
        ),
        extra_words,
    )
    has_extra_copy = (
        col("certain") + col("running_total") - extra_words / 2 < col("target")
    ) & (extra_words > 0)
    return running_totals.withColumns(
        {
            "won": has_extra_copy,
            "n_copies": floor(expected_copies) + has_extra_copy.cast("int"),
        }
    )
