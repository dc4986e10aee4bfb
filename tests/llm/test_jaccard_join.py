import random
import string
from fractions import Fraction
from itertools import combinations

import duckdb
import pytest

from forecourt.llm import frames
from forecourt.llm.jaccard_join import (
    JaccardJoin,
    SimilarityConfig,
    drop_near_duplicates,
)
from forecourt.llm.jobs import near_duplicate_components
from forecourt.plain_sql import plain_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    apply_random_edits,
    random_words,
    split_words,
)

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text: str | None, n: int) -> frozenset:
    words = split_words((text or "").translate(ASCII_LOWERCASE_MAP))
    starts = range(max(len(words) - n + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + n]) for start in starts)


def brute_force_jaccard_pairs(shingle_sets: dict, threshold: float) -> list[tuple]:
    return [
        (a, b, len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(sorted(shingle_sets.items()), 2)
        if x and len(x & y) >= Fraction(str(threshold)) * len(x | y)
    ]


@pytest.mark.parametrize(
    "n, threshold, vocabulary", [(4, 0.85, 5000), (1, 0.75, 25), (2, 0.5, 12)]
)
def test_matches_brute_force_pairwise_comparison(
    spark, like_a_cluster, monkeypatch, n, threshold, vocabulary
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr("forecourt.llm.jaccard_join._BLOCK_HOLDERS", 3)
    rng = random.Random(n)
    common_suffix = random_words(rng, 6, vocabulary)
    texts = [
        random_words(rng, size, vocabulary)
        for size in (1, 2, 3, 4, 5, 9, 20, 40, 60, 100, 150)
    ]
    while len(texts) < 300:
        variant = apply_random_edits(
            rng, rng.choice(texts), rng.randrange(4), vocabulary
        )
        texts.append(
            rng.choice(
                [
                    variant,
                    variant,
                    variant[: len(variant) * 6 // 7],
                    variant + common_suffix,
                ]
            )
        )
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "é\xa0ü 𝔘𝔘 Àb\u2028c",
    ]
    rows = list(zip(rng.sample(range(-999, 999), len(texts)), texts))
    shingle_sets = {doc_id: shingles(text, n) for doc_id, text in rows}
    edges = brute_force_jaccard_pairs(shingle_sets, threshold)
    components = {doc_id: doc_id for doc_id in shingle_sets}
    for a, b, _ in edges:
        low, high = sorted((components[a], components[b]))
        components = {
            doc_id: low if label == high else label
            for doc_id, label in components.items()
        }
    canonical_ids = {
        a: (
            min(b for b in shingle_sets if shingle_sets[b] == doc_shingles)
            if doc_shingles
            else a
        )
        for a, doc_shingles in shingle_sets.items()
    }

    join = JaccardJoin.of(documents(spark, rows), SimilarityConfig(n, threshold))
    assert to_multiset(join.components()) == to_multiset(
        (d, len(shingle_sets[d]), components[d]) for d in shingle_sets
    )
    assert to_multiset(join.membership()) == to_multiset(canonical_ids.items())
    assert to_multiset(join.pairs()) == to_multiset(
        edge for edge in edges if all(canonical_ids[d] == d for d in edge[:2])
    )


def test_sample_matches_plain_sql(spark, corpus):
    connection = duckdb.connect()
    connection.read_parquet(f"{corpus}/documents.parquet").create_view("documents")
    expected = connection.sql(plain_sql(near_duplicate_components))
    result = near_duplicate_components(spark, corpus)
    assert result.columns == expected.columns
    assert to_multiset(result) == to_multiset(expected.fetchall())


def test_keeps_one_row_per_near_duplicate_group(spark):
    rng = random.Random(9)
    base_words = random_words(rng, 150)
    long_text = random_words(rng, 100_000)
    passage = random_words(rng, 60)
    clean_rows = [
        (doc_id, " ".join(passage + random_words(rng, 30)))
        for doc_id in range(5000, 5300)
    ]
    clean_rows += [
        (1, " ".join(long_text)),
        (3, "said twice"),
        (4, None),
        (4, None),
        (None, "no id"),
    ]
    near_duplicates = [
        (doc_id, " ".join(apply_random_edits(rng, base_words, 1)))
        for doc_id in range(10, 2000)
    ]
    duplicates = [(2, " ".join(long_text[9000:])), (3, "said twice"), (5, "No  ID")]
    df = documents(spark, clean_rows + near_duplicates + duplicates)
    result = drop_near_duplicates(df)
    assert result.columns == df.columns
    assert to_multiset(result.select("doc_id", "text")) == to_multiset(
        clean_rows + near_duplicates[:1]
    )


def test_empty_table(spark):
    assert JaccardJoin.of(documents(spark, [])).components().collect() == []
