import random
import re
from functools import cache

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col

from forecourt.llm import frames
from forecourt.llm.decontamination import (
    MatchConfig,
    find_benchmark_matches,
    drop_contaminated,
    flag_contaminated,
    simhash,
)
from forecourt.llm.jobs import benchmark_contamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    apply_random_edits,
    random_words,
    table_rows,
)

ITEMS_SCHEMA = "item_id bigint, text string"


@cache
def hash_bits(word: str) -> np.ndarray:
    digest = xxhash.xxh64_intdigest(word.encode(), seed=42)
    return np.array([digest >> bit & 1 for bit in range(64)])


def reference_simhash(words: list[str]) -> np.ndarray:
    return 2 * sum(map(hash_bits, set(words))) > len(set(words))


def brute_force_window_matches(rows, items, config: MatchConfig) -> list[tuple]:
    def build_shingles(words):
        return set(
            map(" ".join, zip(*(words[n:] for n in range(config.shingle_words))))
        )

    best_matches = []
    for doc_id, text in rows:
        for item_id, item_text in items:
            doc_words, item_words = (
                re.findall(r"[^\W_]+", (t or "").lower()) for t in (text, item_text)
            )
            matches = []
            for start in range(max(len(doc_words) - len(item_words), 0) + 1):
                window = doc_words[start : start + len(item_words)]
                if intersection_weight := sum(
                    map(len, build_shingles(window) & build_shingles(item_words))
                ):
                    similarity = intersection_weight / sum(
                        map(len, build_shingles(window) | build_shingles(item_words))
                    )
                    hamming = (
                        reference_simhash(window) != reference_simhash(item_words)
                    ).sum()
                    if similarity >= config.threshold and hamming <= config.radius:
                        matches.append(
                            (doc_id, item_id, similarity, hamming, start, len(window))
                        )
            best_matches += sorted(matches, key=lambda match: -match[2])[:1]
    return best_matches


@pytest.mark.parametrize(
    "matching, broadcast_rows",
    [(MatchConfig(), 10**6), (MatchConfig(0.3, 2, 11, 4), 0)],
)
def test_matches_brute_force_window_search(
    spark, monkeypatch, matching, broadcast_rows
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(3)
    sequences = [random_words(rng, size, 300) for size in (3, 8, 15, 15, 31, 50)]
    items = [*enumerate(map(" ".join, sequences)), (6, None), (7, ""), (8, "one")]
    rows = list(enumerate(EDGE_CASE_TEXTS))
    for doc_id in range(10, 110):
        passage = apply_random_edits(rng, rng.choice(sequences), rng.randrange(5))
        padding = [random_words(rng, rng.choice([0, 0, 7, 70]), 300) for _ in "ab"]
        rows.append((doc_id, ", ".join([*padding[0], *passage, *padding[1]]).upper()))
    expected = brute_force_window_matches(rows, items, matching)
    assert 30 < len(expected) < 100
    result = find_benchmark_matches(
        documents(spark, rows), documents(spark, items * 2, ITEMS_SCHEMA), matching
    )
    assert to_multiset(result) == to_multiset(expected)


@pytest.mark.parametrize("n_words", [1, 127, 128, 40_000])
def test_simhash_uses_bitwise_majority(spark, n_words):
    words = [f"w{n}" for n in range(n_words)]
    df = spark.createDataFrame([(words,)], "words array<string>")
    fingerprint = df.select(simhash(col("words"), n_words)).first()[0]
    assert [fingerprint >> bit & 1 for bit in range(64)] == list(
        reference_simhash(words)
    )


def test_flags_sample_documents_containing_benchmark_items(spark, corpus):
    def normalise(text):
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = [normalise(text) for (text,) in table_rows(corpus, "benchmark", "text")]
    texts = {
        doc_id: normalise(text)
        for doc_id, text in table_rows(corpus, "documents", "doc_id", "text")
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(expected.values())
    flags = benchmark_contamination(spark, corpus).select("doc_id", "contaminated")
    assert to_multiset(flags) == to_multiset(expected.items())


def test_rows_with_null_or_duplicate_ids_are_filtered_independently(spark):
    rng = random.Random(4)
    item = " ".join(random_words(rng, 20))
    long_text = " ".join(random_words(rng, 200_000))
    clean_rows = [(None, "fine"), (1, "fine too"), (2, None), (2, None), (4, long_text)]
    rows = [
        *clean_rows,
        (None, item),
        (1, item),
        (3, item),
        (3, item),
        (5, f"{long_text} {item}"),
    ]
    df = documents(spark, rows)
    benchmark = documents(spark, [(None, item)], ITEMS_SCHEMA)
    result = drop_contaminated(df, benchmark)
    assert result.columns == df.columns
    assert to_multiset(result.select("doc_id", "text")) == to_multiset(clean_rows)


def test_empty_tables(spark):
    rows = [(1, "a b c")]
    empty_benchmark = documents(spark, [], ITEMS_SCHEMA)
    assert to_multiset(
        flag_contaminated(documents(spark, rows), empty_benchmark)
    ) == to_multiset([(1, False, 0, 0.0)])
    assert (
        flag_contaminated(
            documents(spark, []), documents(spark, rows, ITEMS_SCHEMA)
        ).collect()
        == []
    )
