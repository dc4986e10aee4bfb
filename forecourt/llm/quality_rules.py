"""Quality filtering on text statistics, using two fixed rules and a learned decision list.

Null or empty text has no words, so all its statistics are 0 and it fails the fixed rules. Each row
is evaluated only on its own text, regardless of its ID or any duplicates. Columns other than
`doc_id` and `text` are ignored.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    inline,
    isnull,
    length,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from forecourt.llm.decision_list import DecisionList, learn_decision_list
from forecourt.llm.expressions import (
    WORD_PATTERN,
    bind,
    count_chars,
    null_to_empty,
    share,
    words,
)
from forecourt.llm.frames import sample_labelled_texts

_REPEAT_WINDOW = 3

# Ratio features available to learned rules, mapped to their (numerator, denominator) columns.
_RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "upper_share": ("n_upper", "word_chars"),
    "letter_share": ("n_letters", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
}


def compute_text_statistics(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return `keep_cols` along with count and ratio statistics for each `text`.

    `word_chars` counts code points within words, `n_symbols` occurrences of `#*$%&|<>`, `n_lines`
    lines with at least one word, `n_dup_lines` those that duplicate an earlier line, and
    `n_repeat_words` words covered by a trigram that occurs more than once in the text.
    """
    text = null_to_empty("text")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_counts(tokens: Column) -> Column:
        counts = {
            "n_words": size(tokens),
            "word_chars": length(concat_ws("", tokens)),
            "n_symbols": count_chars(text, "#*$%&|<>"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeated_ngrams(tokens),
            "n_lines": size(lines),
            "n_upper": count_chars(text, r"\p{Lu}"),
            "n_letters": count_chars(text, r"\p{L}"),
        }
        return array(
            struct(*(n.cast("long").alias(name) for name, n in counts.items()))
        )

    ratios = {
        name: share(col(num), col(denom)) for name, (num, denom) in _RATIOS.items()
    }
    return df.select(*keep_cols, inline(bind(words(text), compute_counts))).withColumns(
        ratios
    )


def learn_quality_rules(
    documents: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> DecisionList:
    """Learn rules that reject documents labelled 0 in `labels` (`doc_id`, `label`).

    The rules are fitted to the statistics of at most `max_examples` labelled documents.
    """
    feature_names = [*_RATIOS, "n_words"]
    examples = compute_text_statistics(
        sample_labelled_texts(documents, labels, max_examples), "doc_id", "label"
    )
    rows = sorted(
        examples.select(xxhash64("doc_id"), "label", *feature_names).collect()
    )
    return learn_decision_list(
        {name: np.array([row[name] for row in rows], float) for name in feature_names},
        np.array([row["label"] == 0 for row in rows], bool),
    )


def apply_quality_rules(
    documents: DataFrame,
    rules: DecisionList,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Evaluate the fixed and learned rules on each row.

    Returns `doc_id`, the text statistics, `base_failed` (failed a fixed rule), `rule` (the first
    matching learned rule) and `kept`.
    """
    too_short = col("n_words") < min_words
    too_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    return (
        compute_text_statistics(documents, "doc_id")
        .withColumns(
            {"base_failed": too_short | too_repetitive, "rule": rules.first_match()}
        )
        .withColumn("kept", ~col("base_failed") & isnull("rule"))
    )


def _count_words_in_repeated_ngrams(tokens: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    Sorting by hash makes duplicate n-grams adjacent, which avoids a quadratic comparison.
    """

    def hash_ngram(first_token: Column, pos: Column) -> Column:
        next_tokens = (tokens[pos + offset] for offset in range(1, _REPEAT_WINDOW))
        return struct(
            xxhash64(first_token, *next_tokens).alias("hash"), pos.alias("at")
        )

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["hash"].isin(
                *(get(sorted_ngrams, i + offset)["hash"] for offset in (-1, 1))
            )

        def get_positions(ngram: Column) -> Column:
            return sequence(ngram["at"], ngram["at"] + _REPEAT_WINDOW - 1)

        positions = flatten(
            transform(F.filter(sorted_ngrams, is_duplicate), get_positions)
        )
        return size(array_distinct(positions))

    first_tokens = F.slice(
        tokens, 1, greatest(size(tokens) - _REPEAT_WINDOW + 1, lit(0))
    )
    return bind(sort_array(transform(first_tokens, hash_ngram)), count_covered_words)
