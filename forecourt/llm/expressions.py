"""Text column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: str | Column) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def words(text: str | Column, pattern: str = WORD_PATTERN) -> Column:
    """Tokenize `text` into words, on ASCII whitespace by default. Null yields an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(pattern), 0)


def count_chars(text: Column, char_class: str) -> Column:
    """Count the characters of `text` that match a regex character class, given without brackets."""
    return length(regexp_replace(text, f"[^{char_class}]+", ""))


def share(numerator: Column, denominator: Column) -> Column:
    """Return the ratio with the denominator clamped to at least 1, so that 0 / 0 yields 0."""
    return numerator / greatest(denominator, lit(1))


def total(items: Column, func: Callable[[Column], Column]) -> Column:
    """Sum an integer-valued `func` over the elements of an array."""
    return aggregate(items, lit(0).cast("long"), lambda acc, item: acc + func(item))


def char_entropy(text: Column) -> Column:
    """Compute the Shannon entropy of `text`, in bits per character."""

    def add_entropy_term(acc: Column, char: Column) -> Column:
        frequency = 1 - share(length(replace(text, char)), length(text))
        return acc - bind(frequency, lambda p: coalesce(p * log2(p), lit(0.0)))

    return aggregate(array_distinct(split(text, "")), lit(0.0), add_entropy_term)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once however often `func` references it.

    A named column does not guarantee this: the optimizer may inline it into a filter or a lambda.
    """
    return transform(array(value), func)[0]
