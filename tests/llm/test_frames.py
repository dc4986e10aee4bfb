import random

import pytest

from forecourt.llm import frames
from forecourt.llm.frames import document_key, join_sparse, stored
from tests.llm.corpus import EDGE_CASE_TEXTS, to_multiset, documents
from tests.support.shuffles import measure_shuffle_write


def make_keyed_documents(spark, rows):
    return stored(documents(spark, rows).select(document_key().alias("key"), "text"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_sparse_matches_regular_join_for_every_strategy(
    spark, like_a_cluster, how
):
    rows = [(doc_id, text) for doc_id in (None, 1, 1, 2) for text in EDGE_CASE_TEXTS]
    docs = make_keyed_documents(spark, rows)
    lookup = make_keyed_documents(spark, [*rows[::5], (9, "absent")]).selectExpr(
        "key", "length(text) AS fact"
    )
    expected = docs.join(lookup, "key", how)
    for n_lookup_rows in (
        6,
        frames.MAX_BROADCAST_ROWS + 1,
        frames.MAX_FILTERED_ROWS + 1,
    ):
        joined = join_sparse(docs, lookup, n_lookup_rows, how)
        assert joined.columns == expected.columns
        assert to_multiset(joined) == to_multiset(expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_prefilter_avoids_shuffling_unmatched_documents(spark, like_a_cluster, how):
    rng = random.Random(17)
    rows = [(doc_id, rng.randbytes(5000).hex()) for doc_id in range(400)]
    docs = make_keyed_documents(spark, rows)
    lookup = make_keyed_documents(spark, rows[::40]).selectExpr("key", "1 AS fact")
    filtered_shuffle_size, unfiltered_shuffle_size = (
        measure_shuffle_write(
            spark, join_sparse(docs, lookup, threshold + 1, how).collect
        )
        for threshold in (frames.MAX_BROADCAST_ROWS, frames.MAX_FILTERED_ROWS)
    )
    assert filtered_shuffle_size < unfiltered_shuffle_size / 20
