"""Word vectors built with random indexing (Sahlgren, "An introduction to random indexing", 2005).

Each word has a sparse index vector derived from its hash, with two +1 and two -1 entries. A word's
embedding is the sum of its context words' index vectors over the whole corpus. Words are hashed
into a fixed number of buckets, so the table size is independent of the corpus. Words only share a
bucket if they end in the same character class, which gives rare and out-of-vocabulary words a
reasonable fallback vector.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.batches import Words, slice_batches

_INDEX_SIGNS = (1, -1, 1, -1)
_POOL_WORDS = 1 << 14

# Classes for a word's last character. All others, such as lowercase letters, form one extra class.
_ENDINGS = (".,;:?", punctuation, ascii_uppercase + digits)
_KIND_OF_BYTE = np.array(
    [
        [*(chr(byte) in chars for chars in _ENDINGS), True].index(True)
        for byte in range(256)
    ]
)


@dataclass(frozen=True)
class WordVectors:
    """An embedding `table` with one unit vector per hash bucket. Unseen buckets are zero."""

    table: np.ndarray

    @property
    def n_features(self) -> int:
        return 2 * self.table.shape[1] + 2

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Pool each text's word vectors into a fixed-length feature vector.

        The features are the mean vector, the mean element-wise product of adjacent vectors, the sum
        of that product's components, and the log word count. The product captures patterns that the
        mean misses, such as consecutive repeats of a word.
        """
        words, dims = Words.of(texts), self.table.shape[1]
        pooled = np.zeros((len(texts), self.n_features), np.float32)
        for out, buckets in zip(
            pooled, words.per_text(_rows(words, words.hashes(), len(self.table)))
        ):
            for start in range(0, len(buckets), _POOL_WORDS):
                vectors = self.table[buckets[start : start + _POOL_WORDS + 1]]
                out[:dims] += vectors[:_POOL_WORDS].sum(axis=0)
                out[dims:-2] += np.einsum("ij,ij->j", vectors[:-1], vectors[1:])
            out /= max(len(buckets), 1)
            out[-2:] = out[dims:-2].sum(), np.log1p(len(buckets))
        return pooled


def learn_word_vectors(
    documents: DataFrame, n_buckets: int = 1 << 15, dims: int = 64, window: int = 2
) -> WordVectors:
    """Learn word vectors from the `text` column, using `window` context words on each side."""
    if not 0 < dims <= 256:
        raise ValueError("dims must be between 1 and 256")
    dim_cols = [f"d{dim}" for dim in range(dims)]

    def sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_buckets, dims), np.int64)
        for batch in slice_batches(batches):
            _accumulate_contexts(sums, Words.of(batch["text"]), window)
        nonzero_buckets = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            [nonzero_buckets, *sums[nonzero_buckets].T], ["row", *dim_cols]
        )

    schema = ", ".join(f"{name} bigint" for name in ["row", *dim_cols])
    partial_sums = documents.select("text").mapInArrow(sum_contexts, schema)
    totals = (
        partial_sums.groupBy("row")
        .agg(*(F.sum(name).cast("float") for name in dim_cols))
        .toArrow()
    )
    buckets, *columns = (column.to_numpy() for column in totals.columns)
    table = np.zeros((n_buckets, dims), np.float32)
    table[buckets] = np.column_stack(columns)
    table = _l2_normalize(table)
    # Mean-centre the vectors to remove the component they all share from frequent context words.
    table[buckets] -= table.sum(axis=0) / max(len(buckets), 1)
    return WordVectors(_l2_normalize(table))


def _rows(words: Words, hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    last_bytes = np.fromiter(map(itemgetter(-1), words.vocabulary), np.uint8)
    n_classes = len(_ENDINGS) + 1
    slots = (hashes >> np.uint64(32)).astype(np.int64) % (n_buckets // n_classes)
    return slots * n_classes + _KIND_OF_BYTE[last_bytes][words.ids]


def _accumulate_contexts(sums: np.ndarray, words: Words, window: int) -> None:
    n_buckets, dims = sums.shape
    hashes = words.hashes()
    row_starts = _rows(words, hashes, n_buckets) * dims
    doc_indices = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    for byte, sign in enumerate(_INDEX_SIGNS):
        dim_indices = (hashes >> np.uint64(8 * byte)).astype(np.uint8).astype(
            np.int64
        ) % dims
        for offset in range(1, window + 1):
            increments = sign * (doc_indices[offset:] == doc_indices[:-offset])
            np.add.at(
                sums.reshape(-1),
                row_starts[offset:] + dim_indices[:-offset],
                increments,
            )
            np.add.at(
                sums.reshape(-1),
                row_starts[:-offset] + dim_indices[offset:],
                increments,
            )


def _l2_normalize(table: np.ndarray) -> np.ndarray:
    return table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)
