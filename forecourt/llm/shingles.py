"""Sets of word n-grams as 64-bit hashes, computed inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forecourt.llm.batches import Words


def iter_shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Each text's distinct `n`-word shingles in ascending order of hash, with A-Z in lower case.

    A text with fewer words has its whole sequence as one shingle, and one without words has none.
    """
    words = Words.of(pc.ascii_lower(texts))
    hashes = words.hashes()
    windows = _hash_windows(np.append(hashes, np.zeros(n - 1, np.uint64)), n)
    for own_words, own_windows in zip(words.per_text(hashes), words.per_text(windows)):
        if len(own_words) >= n:
            ordered = np.sort(own_windows[: len(own_words) - n + 1])
            yield ordered[np.append(True, ordered[1:] != ordered[:-1])]
        else:
            yield _hash_windows(own_words, max(len(own_words), 1))


def _hash_windows(hashes: np.ndarray, n: int) -> np.ndarray:
    count = len(hashes) - n + 1
    state = np.zeros(count, np.uint64)
    for step in range(n):
        state = (state ^ hashes[step : step + count]) * np.uint64(0x9E3779B97F4A7C15)
        state ^= state >> np.uint64(29)
    return state.view(np.int64)
