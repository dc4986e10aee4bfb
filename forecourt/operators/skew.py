"""Joins and per-key selection that keep partitions balanced when keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    row_number,
    struct,
    when,
    xxhash64,
)

from forecourt.operators.ordering import Ordering

_MAX_BLOOM_FILTER_WORDS = 1 << 21


def join_skewed(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, which may have hot keys, to a `lookup` with few rows per key.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a
    shuffle and nothing downstream relies on the join's partitioning. An aggregation on the same
    keys, before or after the join, prevents that. Adding a hash of the keys as an extra join key
    forces dedicated shuffles for the join. A small lookup is still broadcast. The join keys must
    have the same types on both sides.
    """
    df, lookup = (side.withColumn("_route", xxhash64(*keys)) for side in (df, lookup))
    return df.join(lookup, ["_route", *keys], how).drop("_route")


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], n: int = 1
) -> DataFrame:
    """Return the first `n` rows per key, ranked by `order_by`.

    For `n` up to the window group limit threshold, Spark applies the limit before the shuffle, so
    a hot key shuffles only `n` rows per task. For larger `n`, rows are numbered in balanced slices.
    """
    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = Ordering(keys, order_by).numbered(df, "_place")
    else:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        ranked = df.withColumn("_place", row_number().over(window))
    return ranked.filter(f"_place <= {n}").select(*df.columns)


def most_frequent(value: str | Column, count_column: str) -> Column:
    """Aggregate to the non-null `value` with the highest count, breaking ties by smallest value."""
    value = col(value) if isinstance(value, str) else value
    sort_key = struct((-col(count_column)).alias("rank"), value.alias("value"))
    return F.min(when(value.isNotNull(), sort_key))["value"]


def bloom_prefilter(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    max_words: int = _MAX_BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Keep rows whose `keys` are in `lookup`, plus a few false positives, without shuffling `df`."""
    return split_by_bloom_filter(df, lookup, keys, max_words)[0]


def split_by_bloom_filter(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    max_words: int = _MAX_BLOOM_FILTER_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `keys` may be in `lookup` and rows whose keys definitely are not.

    The Bloom filter uses at most `max_words` 64-bit words, so the broadcast size is bounded for
    any number of keys. At the default size, ten million keys give a false positive rate of about
    1%. The keys must have the same types on both sides.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = expr(f"pmod({key_hash} >> 18, {max_words})")
    bit_mask = expr(
        " | ".join(
            f"shiftleft(1L, int(({key_hash} >> {shift}) & 63))" for shift in (0, 6, 12)
        )
    )
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        bit_mask.bitwiseAND(col("_bits")) == bit_mask
    )
    candidates, unmatched = (
        df.join(broadcast(bloom_filter), might_contain, how) for how in ("semi", "anti")
    )
    return candidates, unmatched


def repartition_for_parallelism(
    df: DataFrame, *keys: str, scan: DataFrame | None = None
) -> DataFrame:
    """Repartition across all cores before costly per-row work if the scan has too few file splits.

    Text compresses so well that a single split can take minutes to parse. With enough splits, `df`
    is returned unchanged, so large inputs are never shuffled here. If `df` is not a plain scan,
    pass its source as `scan`.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if (
        2 * (df if scan is None else scan).select(*keys).rdd.getNumPartitions()
        > parallelism
    ):
        return df
    return df.repartition(parallelism, *keys)
