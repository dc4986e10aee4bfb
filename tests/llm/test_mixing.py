import math
import random
from collections import Counter, defaultdict

import pytest

from forecourt.llm.jobs import source_mix
from forecourt.llm.mixing import (
    cycling_weights,
    mix_sources,
    named_weights,
    plan_mix,
    with_targets,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    split_words,
    table_rows,
)
from tests.support.shuffles import measure_shuffle_write

SOURCE_DOCS_SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS = cycling_weights((1, 2, 3))


def expected_target_sizes(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped_targets = {
        name: 1 + i % 3 for i, name in enumerate(sorted_sources)
    }, {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(capped_targets.values())
        targets = {
            name: remaining_budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        sources_over_cap = [name for name in weights if targets[name] > 3 * sizes[name]]
        if not sources_over_cap:
            return targets | capped_targets
        capped_targets |= {name: 3 * sizes[name] for name in sources_over_cap}
        weights = {
            name: weight
            for name, weight in weights.items()
            if name not in sources_over_cap
        }


def assert_balanced(plan: list, rows: list[tuple]) -> None:
    doc_sizes = [
        (doc_id, len(split_words(text)), source) for doc_id, text, source in rows
    ]
    assert to_multiset(
        (row.doc_id, row.size, row.source) for row in plan
    ) == to_multiset(doc_sizes)
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    sizes = {
        name: sum(row.size for row in source_rows)
        for name, source_rows in by_source.items()
    }
    for name, target in expected_target_sizes(sizes).items():
        source_rows = by_source[name]
        assert all(row.source_size == sizes[name] for row in source_rows)
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert all(
            row.taken == row.copies * row.size and 0 <= row.copies <= 3
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1
        )
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            target, rel=1e-5
        )
        tilts = [
            math.log(row.rate) / row.size
            for row in source_rows
            if row.size and 1e-200 < row.rate < 3
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def test_sample_corpus_meets_targets_with_exponentially_tilted_rates(spark, corpus):
    rows = table_rows(corpus, "documents", "doc_id", "text", "source")
    assert_balanced(source_mix(spark, corpus).collect(), rows)


def test_handles_edge_cases_capped_sources_and_repartitioning(spark, like_a_cluster):
    rng = random.Random(13)
    sources = (
        ["hot"] * 600
        + ["B"] * 100
        + ["é"] * 90
        + ["\uffff"] * 70
        + ["𝔘"] * 5
        + [None] * 60
    )
    rows = [
        (n, "w " * int(rng.lognormvariate(4, 1)), name)
        for n, name in enumerate(sources)
    ]
    rows += [(None, text, "B") for text in EDGE_CASE_TEXTS] + [
        (-1, "a b " * 50, "hot")
    ] * 500
    rows += [(-2, None, "wordless"), (-3, "w " * 50_000, "hot"), (-4, "x", "")]
    docs_df = documents(spark, rows, SOURCE_DOCS_SCHEMA)
    plan = plan_mix(docs_df, WEIGHTS).collect()
    assert_balanced(plan, rows)

    mixed_df = mix_sources(docs_df.repartition(3), WEIGHTS)
    assert mixed_df.columns == docs_df.columns
    expected = Counter(row.doc_id for row in plan for _ in range(row.copies))
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected


def test_upsamples_without_shuffling_text_column(spark, like_a_cluster):
    rng = random.Random(16)
    texts = [rng.randbytes(10_000).hex() + " w" * rng.randrange(3) for _ in range(300)]
    rows = [
        (n, text, rng.choice(["a", "b", None]))
        for n, text in enumerate(texts + EDGE_CASE_TEXTS)
    ]
    docs_df = documents(spark, rows, SOURCE_DOCS_SCHEMA)
    mixed_rows = []
    shuffle_bytes = measure_shuffle_write(
        spark, lambda: mixed_rows.extend(mix_sources(docs_df, WEIGHTS).collect())
    )
    assert shuffle_bytes < sum(map(len, texts)) / 10
    plan = plan_mix(docs_df, WEIGHTS).collect()
    expected = (rows[row.doc_id] for row in plan for _ in range(row.copies))
    assert to_multiset(row[:3] for row in mixed_rows) == to_multiset(expected)


def test_excludes_source_without_weight(spark):
    rows = [(1, "a b", "kept"), (2, "c d", "kept"), (3, "e f g h", "other")]
    plan_df = plan_mix(
        documents(spark, rows, SOURCE_DOCS_SCHEMA),
        named_weights({"kept": 0.5, "absent": 1}),
    )
    assert to_multiset(plan_df.select("doc_id", "copies")) == to_multiset(
        [(1, 2), (2, 2), (3, 0)]
    )


def test_redistributes_excess_until_no_target_exceeds_cap(spark):
    rows = [(1000, 1.0), (10, 2.0), (210, 3.0), (0, 1.0), (7, None)]
    sources_df = spark.createDataFrame(rows, "source_size bigint, weight double")
    assert [row.target for row in with_targets(sources_df, 3).collect()] == [
        567,
        30,
        630,
        0,
        0,
    ]


def test_thousands_of_sources(spark):
    rng = random.Random(15)
    rows = [
        (n, "w " * rng.randrange(1, 60), f"site{rng.randrange(3000)}")
        for n in range(12_000)
    ]
    assert_balanced(
        plan_mix(documents(spark, rows, SOURCE_DOCS_SCHEMA), WEIGHTS).collect(), rows
    )


def test_empty_table(spark):
    assert plan_mix(documents(spark, [], SOURCE_DOCS_SCHEMA), WEIGHTS).collect() == []
    assert (
        mix_sources(documents(spark, [], SOURCE_DOCS_SCHEMA), WEIGHTS).collect() == []
    )
