import random

import pytest

from forecourt.llm import frames
from forecourt.llm.jobs import line_dedup
from forecourt.llm.line_dedup import (
    CHARACTER_PATTERN,
    EditDistanceConfig,
    drop_duplicate_lines,
    find_duplicate_lines,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    apply_random_edits,
    random_words,
    split_words,
    table_rows,
)


def distance(a: list[str], b: list[str]) -> int:
    prev_row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
        prev_row = row
    return prev_row[-1]


def brute_force_line_dedup(rows, max_edits: int, min_words: int) -> list[tuple]:
    seen, result = [], []
    for doc_id, text in sorted(rows):
        lines = [] if text is None else text.split("\n")
        retained_lines = []
        n_exact = 0
        n_near = 0
        for line in lines:
            words = split_words(line)
            if words and words in seen:
                n_exact += 1
            elif len(words) >= min_words and any(
                distance(words, other) <= max_edits
                for other in seen
                if len(other) >= min_words and abs(len(other) - len(words)) <= max_edits
            ):
                n_near += 1
            else:
                retained_lines.append(line)
            seen.append(words)
        result.append(
            (doc_id, text and "\n".join(retained_lines), len(lines), n_exact, n_near)
        )
    return result


@pytest.mark.parametrize("max_edits, min_words", [(0, 1), (1, 2), (1, 6), (2, 3)])
def test_matches_brute_force_dedup(
    spark, like_a_cluster, monkeypatch, max_edits, min_words
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    rng = random.Random(max_edits)
    # A four-word vocabulary produces a wide variety of near-duplicate lines.
    base_lines = [random_words(rng, size, 4) for size in (1, 3, 5, 6, 7, 8, 12, 13, 20)]

    def random_line() -> str:
        return rng.choice([" ", " \t"]).join(
            apply_random_edits(rng, rng.choice(base_lines), rng.randrange(4), 4)
        )

    texts = [
        "\n".join(random_line() for _ in range(rng.randrange(1, 8))) for _ in range(90)
    ]
    rows = list(zip(rng.sample(range(-500, 500), 96), [*texts, *EDGE_CASE_TEXTS]))
    expected = brute_force_line_dedup(rows, max_edits, min_words)
    assert sum(row[4] for row in expected) >= 50 * max_edits
    result_df = drop_duplicate_lines(
        documents(spark, rows), EditDistanceConfig(max_edits, min_words)
    )
    assert to_multiset(result_df) == to_multiset(expected)


def test_character_level_edit_distance_matches_lines_with_typos(spark):
    rows = [
        (1, "All rights reserved\nYes"),
        (2, "Yet\nAll rigts résérved\nAll rihts réserved"),
    ]
    duplicates_df = find_duplicate_lines(
        documents(spark, rows), EditDistanceConfig(2, 10, CHARACTER_PATTERN)
    )
    assert to_multiset(duplicates_df) == to_multiset([(2, 2, 1, 0, 2)])


def test_thousands_of_templated_lines_match_first_occurrence(spark):
    rows = [(n, f"this page was viewed {n} times today") for n in range(5000)]
    expected = [(n, 0, 0, 0, 1) for n in range(1, 5000)]
    assert to_multiset(find_duplicate_lines(documents(spark, rows))) == to_multiset(
        expected
    )


def test_handles_long_lines_null_ids_and_duplicate_rows(spark):
    words = random_words(random.Random(5), 100_000)
    long_line = " ".join(words)
    shortened = " ".join(words[:70_000] + words[70_001:])
    repeated_lines = "\n".join(["again"] * 50_000)
    rows = [
        (1, long_line),
        (2, f"a\n{shortened}\nb"),
        (3, "c\nb"),
        (3, "c\nb"),
        (None, "a"),
    ]
    expected = [(1, long_line, 1, 0, 0), (2, "b", 3, 1, 1), *[(3, "c", 2, 1, 0)] * 2]
    expected += [(None, "a", 1, 0, 0), (4, "again", 50_000, 49_999, 0)]
    assert to_multiset(
        drop_duplicate_lines(documents(spark, [*rows, (4, repeated_lines)]))
    ) == to_multiset(expected)


def test_removes_duplicate_lines_from_sample_corpus(spark, corpus):
    def tokenize_nonempty_lines(texts) -> list[tuple]:
        tokenized_lines = (
            tuple(split_words(line)) for text in texts for line in text.split("\n")
        )
        return [line for line in tokenized_lines if line]

    before = tokenize_nonempty_lines(
        text for (text,) in table_rows(corpus, "documents", "text")
    )
    result = line_dedup(spark, corpus).collect()
    after = tokenize_nonempty_lines(row.text for row in result)
    assert sum(row.n_exact for row in result) == len(before) - len(set(before))
    assert (
        len(after)
        == len(set(after))
        == len(set(before)) - sum(row.n_near for row in result)
    )


def test_empty_table(spark):
    assert drop_duplicate_lines(documents(spark, [])).collect() == []
