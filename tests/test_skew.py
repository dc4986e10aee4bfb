"""Tests that operators return exact results and keep partitions balanced under data skew."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lead

from forecourt.operators.components import find_linked_groups
from forecourt.operators.ordering import SLICE, Ordering
from forecourt.operators.skew import (
    top_n_per_key,
    join_skewed,
    split_by_bloom_filter,
    repartition_for_parallelism,
)
from tests.support.compare import assert_rows_equal, collect_rows

N_ROWS = 30_000


@pytest.fixture
def lopsided(spark):
    return spark.range(0, N_ROWS, 1, 8).selectExpr(
        "IF(id % 3 > 0, 0, id % 500) AS key", "xxhash64(id) AS place", "id"
    )


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_skew_join_splits_hot_key_between_aggregations(lopsided, like_a_cluster):
    counts_df = lopsided.groupBy("key").agg(count("*").alias("size"))
    result_df = (
        join_skewed(lopsided, counts_df, ["key"])
        .groupBy("key")
        .agg(F.max("place"), F.max("size"))
    )
    assert "skew=true" in executed_plan(result_df)


def test_top_n_applies_partial_limit_before_shuffle(lopsided):
    assert "row_number(), 2, Partial" in executed_plan(
        top_n_per_key(lopsided, ["key"], ["place"], 2)
    )


def test_sliced_windows_match_native_window_functions(lopsided, like_a_cluster):
    ordering = Ordering(["key"], ["place"])
    sliced_df = ordering.sliced(lopsided)
    assert (
        max(row["count"] for row in collect_rows(sliced_df.groupBy(SLICE).count()))
        < N_ROWS / 4
    )

    result_df = ordering.with_totals(
        ordering.with_neighbours(sliced_df, "id"), col("id")
    )
    window = Window.partitionBy("key").orderBy("place")
    expected_df = lopsided.select(
        "id",
        lag("id").over(window).alias("before"),
        lead("id").over(window).alias("after"),
        F.sum("id").over(window).alias("running_total"),
        F.sum("id").over(Window.partitionBy("key")).alias("group_total"),
    )
    flattened_df = result_df.selectExpr(
        "id",
        "previous.id AS before",
        "next.id AS after",
        "running_total",
        "group_total",
    )
    assert_rows_equal(flattened_df, collect_rows(expected_df))


def test_chain_and_star_graphs_each_form_one_connected_component(spark):
    chain_df = spark.range(600).selectExpr(
        "id AS member", "explode(array(id, id + 1)) AS value"
    )
    star_df = spark.range(1000, 6000).selectExpr("id AS member", "-1L AS value")
    isolated_df = spark.sql("SELECT 9999L AS member, -2L AS value")
    components_df = (
        find_linked_groups(chain_df.union(star_df).union(isolated_df))
        .groupBy("group_id", "group_size")
        .count()
    )
    assert sorted(map(tuple, components_df.collect())) == [
        (0, 600, 600),
        (1000, 5000, 5000),
    ]


def test_repartitions_only_inputs_with_few_partitions(spark):
    partitioned_df = spark.range(0, 100, 1, 50)
    assert repartition_for_parallelism(partitioned_df, "id") is partitioned_df
    assert (
        repartition_for_parallelism(
            partitioned_df.coalesce(1), "id"
        ).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )


@pytest.mark.parametrize(
    "max_words, most_likely", [(1, N_ROWS), (1 << 12, N_ROWS // 9)]
)
def test_bloom_filter_splits_rows_without_false_negatives(
    spark, max_words, most_likely
):
    df = spark.range(N_ROWS)
    splits = split_by_bloom_filter(df, df.filter("id % 10 = 0"), ["id"], max_words)
    candidate_ids, unmatched_ids = (
        [row.id for row in split_df.collect()] for split_df in splits
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(N_ROWS))
    assert all(row_id % 10 for row_id in unmatched_ids)
    assert len(candidate_ids) <= most_likely
