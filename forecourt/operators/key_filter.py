"""A Bloom filter of record IDs, built and queried as a table.

This is a blocked Bloom filter: all bits for an ID are in one 64-bit word (Putze, Sanders and
Singler, "Cache-, hash- and space-efficient Bloom filters", 2007). Building it is an aggregation and
a lookup is a single join, so the filter never has to fit on one machine. At two bytes per ID, the
false positive rate is about 0.5%.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, collect_list, expr, size, sort_array, struct

from forecourt.operators.skew import join_skewed

BYTES_PER_WORD = 8
_IDS_PER_WORD = 4
_BITS_PER_ID = 6
_WORDS_PER_ROW = 8192


def required_filter_words(n_ids: int) -> int:
    """Return the number of 64-bit words needed for `n_ids` distinct IDs."""
    return n_ids // _IDS_PER_WORD + 1


def build_bloom_filter(ids: DataFrame, n_words: int) -> DataFrame:
    """Build the filter as rows of consecutive `words`, each starting at index `first_word`."""
    zero_words = ids.sparkSession.range(n_words).selectExpr(
        "id AS word_no", "0L AS bits"
    )
    return (
        ids.select(_word_index(n_words), _bits())
        .unionByName(zero_words)
        .groupBy("word_no")
        .agg(bit_or("bits").alias("word"))
        .groupBy(expr(f"word_no - word_no % {_WORDS_PER_ROW} AS first_word"))
        .agg(sort_array(collect_list(struct("word_no", "word")))["word"].alias("words"))
    )


def count_filter_words(bloom_filter: DataFrame) -> int:
    """Count the words in a filter loaded from storage."""
    return bloom_filter.agg(F.sum(size("words"))).first()[0]


def flag_maybe_known(df: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Add `maybe_known`, which is false only if `record_id` is definitely not in the filter."""
    words = bloom_filter.selectExpr(
        "first_word", "posexplode(words) AS (n, word)"
    ).selectExpr("first_word + n AS word_no", "word")
    probes = df.select("*", _word_index(count_filter_words(bloom_filter)))
    return (
        join_skewed(probes, words, ["word_no"])
        .select("*", _bits())
        .selectExpr(*df.columns, "word & bits = bits AS maybe_known")
    )


def _word_index(n_words: int) -> Column:
    return expr(f"pmod(xxhash64(record_id), {n_words}) AS word_no")


def _bits() -> Column:
    """Build the ID's bit mask, setting one bit for each six-bit chunk of a second hash."""
    offsets = [
        f"int(shiftright(xxhash64(1, record_id), {6 * n}) & 63)"
        for n in range(_BITS_PER_ID)
    ]
    return expr(" | ".join(f"shiftleft(1L, {offset})" for offset in offsets)).alias(
        "bits"
    )
