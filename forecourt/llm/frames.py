"""Shared DataFrame helpers for reading, materialising, sampling and joining corpus tables."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, from_json, inline, lit, struct, xxhash64
from pyspark.sql.types import ArrayType, StructType

from forecourt.operators.skew import split_by_bloom_filter
from forecourt.session import materialise_as_table

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

MAX_BROADCAST_ROWS = 1_000_000
# At this many keys, a default-sized Bloom filter has a false positive rate of one in three.
MAX_FILTERED_ROWS = 50_000_000

_MATERIALISE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each Arrow batch sent to Python is held in several copies, all off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from Parquet under `data_dir`."""
    return spark.read.schema(CORPUS_SCHEMAS[table]).parquet(
        f"{data_dir}/{table}.parquet"
    )


def document_key() -> Column:
    """Build an (id, text hash) key that identifies documents even with null or duplicate ids.

    Null struct fields compare as equal, so joins on this key are null-safe.
    """
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def stored(rows: DataFrame) -> DataFrame:
    """Materialise `rows` as a table in shared storage and clean up its shuffle files immediately.

    A multi-step job then only needs enough local disk for its largest step, not for all of them.
    """
    conf = rows.sparkSession.conf
    original_conf = {name: conf.get(name) for name in _MATERIALISE_CONF}
    for name, value in _MATERIALISE_CONF.items():
        conf.set(name, value)
    try:
        return materialise_as_table(rows)
    finally:
        for name, value in original_conf.items():
            conf.set(name, value)


def broadcast_if_small(rows: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if `n_rows` is at most `MAX_BROADCAST_ROWS`. Assumes narrow rows."""
    return broadcast(rows) if n_rows <= MAX_BROADCAST_ROWS else rows


def join_sparse(
    rows: DataFrame,
    lookup: DataFrame,
    n_lookup_rows: int,
    how: str = "inner",
    on: str = "key",
) -> DataFrame:
    """Join wide `rows`, such as texts, to a narrow `lookup` matching a subset, minimising shuffle.

    A small lookup is broadcast. For a larger one, a Bloom filter selects the rows to shuffle. All
    rows are shuffled only if the lookup would saturate the filter. Each path gives the same result.
    """
    if not MAX_BROADCAST_ROWS < n_lookup_rows <= MAX_FILTERED_ROWS:
        return rows.join(broadcast_if_small(lookup, n_lookup_rows), on, how)
    candidates, unmatched = split_by_bloom_filter(rows, lookup, [on])
    joined = candidates.join(lookup, on, how)
    keeps_unmatched = how in ("left", "left_anti")
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if keeps_unmatched
        else joined
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a DataFrame of literals. Unlike `createDataFrame`, this starts no Python worker."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps([dict(zip(struct_type.names, row)) for row in rows])
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(rows_json), ArrayType(struct_type)))
    )


def deterministic_sample(
    rows: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame:
    """Sample the `max_rows` rows with the lowest hash of `keys`, independent of partitioning."""
    return rows.orderBy(xxhash64(*keys), *keys).limit(max_rows)


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Deterministically sample up to `max_examples` documents as `doc_id`, `label` and `text`.

    `labels` has `doc_id` and `label`. Labels other than 0 and 1 are ignored, conflicting labels
    resolve to 0, and documents are deduplicated by `doc_id`.
    """
    doc_labels = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
    )
    matched_labels = doc_labels.join(documents.select("doc_id").distinct(), "doc_id")
    sampled_labels = broadcast(
        deterministic_sample(matched_labels, ["doc_id"], max_examples)
    )
    texts = documents.select("doc_id", "text").join(sampled_labels, "doc_id")
    return texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
