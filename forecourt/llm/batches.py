"""Splitting the texts of Arrow batches into words, inside tasks."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle

import forecourt

# The code travels with the tasks, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(forecourt)


@dataclass(frozen=True)
class Words:
    """The words of several texts, one after the other, as `ids` into their `vocabulary`.

    Text number `i` has the words from `bounds[i]` up to `bounds[i + 1]`.
    """

    vocabulary: list[bytes]
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split `texts` at ASCII white space. Null has no words."""
        pieces = pc.ascii_split_whitespace(texts.fill_null(""))
        is_word = pc.greater(pc.binary_length(pieces.flatten()), 0)
        encoded = pieces.flatten().filter(is_word).dictionary_encode()
        owners = pc.list_parent_indices(pieces).filter(is_word).to_numpy()
        return cls(
            encoded.dictionary.cast(pa.large_binary())
            .to_numpy(zero_copy_only=False)
            .tolist(),
            encoded.indices.to_numpy(),
            np.searchsorted(owners, np.arange(len(texts) + 1)),
        )

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        return np.fromiter(map(xxhash.xxh3_64_intdigest, self.vocabulary), np.uint64)[
            self.ids
        ]

    def per_text(self, values: np.ndarray) -> Iterator[np.ndarray]:
        """`values`, which has an entry per word, cut into one piece per text."""
        return (values[start:end] for start, end in pairwise(self.bounds.tolist()))


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """A task's `batches` in slices with about `slice_bytes` of `text`, which bounds its memory."""
    for batch in batches:
        ends = np.cumsum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64
        )
        cuts = np.flatnonzero(np.diff(ends // slice_bytes, prepend=-1))
        for start, end in pairwise([*cuts.tolist(), len(batch)]):
            yield batch.slice(start, end - start)
    # The worker outlives its task, and would keep these pages while the JVM needs them.
    pa.default_memory_pool().release_unused()


def to_list_array(pieces: list[np.ndarray]) -> pa.ListArray:
    """An Arrow array with each of the `pieces`, of which there is at least one, as a list."""
    offsets = np.cumsum([0, *map(len, pieces)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(pieces))
