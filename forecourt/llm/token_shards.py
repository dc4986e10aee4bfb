"""Compressed token id shards with random access to individual documents.

A token store is a directory with two parts:

- `shards` holds the token ids as little-endian integers, sorted by `doc_id`. Each shard is a
  seekable Zstandard file, and documents never span frames.
- `index` is a Parquet table that maps each document to its shard, frame and offset.

Each task attempt writes a uniquely named shard, and Spark commits the index rows of only one
attempt, so orphaned files from a lost executor are never read.
"""

import os
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby, pairwise
from operator import itemgetter
from pathlib import Path
from string import ascii_letters, ascii_lowercase, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, spark_partition_id, xxhash64
from tokenizers import Tokenizer

from forecourt.llm.batches import Words, slice_batches
from forecourt.llm.frames import stored
from forecourt.llm.seekable import SeekableReader, SeekableWriter
from forecourt.sources.task_files import attempt_file_name, create_file, open_file

_LOCATION_SCHEMA = "shard string, frame int, frame_offset bigint, id_bytes int"
_INDEX_SCHEMA = f"doc_id bigint, start bigint, n_tokens bigint, {_LOCATION_SCHEMA}"
_TOKENS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_MAX_REMEMBERED_WORDS = 600_000


@dataclass(frozen=True)
class TokenizerConfig:
    """Tokenizer settings: a `tokenizers` file and the end-of-document token id.

    Set `wordwise` if the tokenizer discards whitespace and encodes whitespace-separated words
    independently. Each distinct word is then encoded once, giving the same ids several times faster.
    """

    tokenizer_file: str
    end_id: int
    wordwise: bool = False


def write_token_shards(
    documents: DataFrame,
    path: str,
    encoding: TokenizerConfig,
    shard_text_bytes: int = 256 << 20,
    frame_tokens: int = 1 << 16,
) -> None:
    """Tokenize each `text` without truncation and write a new token store at `path`.

    A null or empty text produces only the end-of-document id. Rows are not deduplicated: those with
    the same `doc_id` are ordered by text hash, and null ids sort first. Empty input produces an
    empty store. Columns other than `doc_id` and `text` are ignored.
    """
    sc = documents.sparkSession.sparkContext
    tokenizer_json = sc.broadcast(
        Path(encoding.tokenizer_file).read_text(encoding="utf-8")
    )

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        encoder = _Encoder(Tokenizer.from_str(tokenizer_json.value), encoding)
        shard_name = attempt_file_name("tokens.zst")
        tokens_written = 0
        with create_file(f"{path}/shards", shard_name) as file:
            writer = SeekableWriter(file)
            for batch in slice_batches(
                chain([first_batch], batches), slice_bytes=2 << 20
            ):
                ids, bounds = encoder.encode(batch["text"])
                frames, offsets = _write_frames(writer, ids, bounds, frame_tokens)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "start": tokens_written + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "shard": pa.repeat(shard_name, len(batch)),
                        "frame": frames,
                        "frame_offset": offsets,
                        "id_bytes": np.full(len(batch), ids.itemsize, np.int32),
                    }
                )
                tokens_written += len(ids)
            writer.finish()

    texts = documents.select(col("doc_id").cast("long"), "text")
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_shards = max(-(-text_bytes // shard_text_bytes), sc.defaultParallelism)
    sort_keys = ["doc_id", xxhash64("text")]
    # Break ties by input partition id so that duplicate rows can be spread across shards.
    sorted_texts = (
        texts.withColumn("origin", spark_partition_id())
        .repartitionByRange(n_shards, *sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
    )
    index = stored(sorted_texts.drop("origin").mapInArrow(write_shard, _INDEX_SCHEMA))
    _with_global_offsets(index).write.parquet(f"{path}/index")


def read_token_shards(
    spark: SparkSession, path: str, doc_ids: DataFrame | None = None
) -> DataFrame:
    """Read `doc_id`, `start`, `n_tokens` and `ids` for all documents, or only those in `doc_ids`.

    `start` is the document's global token offset, and `ids` holds little-endian unsigned 32-bit
    integers. Only frames containing requested documents are read, and each frame's checksum is
    verified.
    """
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")
    if doc_ids is not None:
        index = index.join(doc_ids.select("doc_id"), "doc_id", "left_semi")

    def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (entry for batch in batches for entry in batch.to_pylist())
        for shard, shard_entries in groupby(entries, itemgetter("shard")):
            with open_file(f"{path}/shards", shard) as file:
                reader = SeekableReader(file)
                for frame, frame_entries in groupby(shard_entries, itemgetter("frame")):
                    yield _slice_documents(reader.frame(frame), list(frame_entries))

    # Set the partition count explicitly: each small index row expands to a whole document.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partitioned_index = index.repartitionByRange(
        n_partitions, "start"
    ).sortWithinPartitions("start")
    return partitioned_index.mapInArrow(read_frames, _TOKENS_SCHEMA)


class _Encoder:
    def __init__(self, tokenizer: Tokenizer, encoding: TokenizerConfig):
        # Spark already uses every core, so tokenizer threads would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._encoding = encoding
        max_id = max(encoding.end_id, *tokenizer.get_vocab().values())
        self._id_type = np.dtype("<u2" if max_id < 1 << 16 else "<u4")
        self._known: dict[bytes, bytes] = {}
        self._skips_preparation = _preserves_plain_words(tokenizer)
        self._folds_case = self._skips_preparation and _lowercases_letters(tokenizer)
        self._marks = _find_separable_punctuation(tokenizer)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and the text offsets."""
        encode = self._by_word if self._encoding.wordwise else self._by_text
        chunks, chunk_bounds = encode(texts)
        bounds = _offsets(chunks)[chunk_bounds] // self._id_type.itemsize
        ids = np.frombuffer(chunks.buffers()[2], self._id_type, bounds[-1])
        return np.insert(ids, bounds[1:], self._encoding.end_id), bounds + np.arange(
            len(bounds)
        )

    def _by_text(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        packed = self._pack(texts.fill_null("").cast(pa.large_binary()).to_pylist())
        return pa.array(packed, pa.large_binary()), np.arange(len(texts) + 1)

    def _by_word(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Encode by word, reusing the ids of `word` for `Word`, `word,` and `WORD!` when safe."""
        words = Words.of(texts)
        word_parts = self._stems_and_marks(words.vocabulary).dictionary_encode()
        packed = self._remembered(word_parts.dictionary).take(word_parts.indices)
        return (
            _split_at_offsets(packed, _offsets(packed)[::2]).take(words.ids),
            words.bounds,
        )

    def _stems_and_marks(self, vocabulary: list[bytes]) -> pa.Array:
        """Split each word in two: its stem and any trailing punctuation after an ASCII letter."""
        words = pa.array(vocabulary, pa.large_binary()).view(pa.large_string())
        stems = pc.ascii_rtrim(words, self._marks)
        ends_in_letter = pc.not_equal(stems, pc.ascii_rtrim(stems, ascii_letters))
        offsets = _offsets(words).repeat(2)[:-1]
        offsets[1::2] += pc.binary_length(
            pc.if_else(ends_in_letter, stems, words)
        ).to_numpy()
        parts = _split_at_offsets(words, offsets)
        if self._folds_case:
            # Lowercase only stems of ASCII letters: accents compose differently with capitals.
            parts = pc.if_else(pc.ascii_is_alpha(parts), pc.ascii_lower(parts), parts)
        return parts.view(pa.large_binary())

    def _remembered(self, distinct_words: pa.Array) -> pa.Array:
        """Return the packed token ids of `distinct_words`, encoding only cache misses."""
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        packed = list(map(self._known.get, words))
        miss_indices = [i for i, ids in enumerate(packed) if ids is None]
        new_words = [words[i] for i in miss_indices]
        new_ids = self._pack_words(new_words)
        for i, ids in zip(miss_indices, new_ids):
            packed[i] = ids
        if len(self._known) < _MAX_REMEMBERED_WORDS:
            self._known.update(zip(new_words, new_ids))
        return pa.array(packed, pa.large_binary())

    def _pack_words(self, words: list[bytes]) -> list[bytes]:
        """Encode words as packed ids, skipping preprocessing for a-z words when it is a no-op."""
        tokenize = self._tokenizer.model.tokenize
        typecode = self._id_type.char
        is_plain = [
            self._skips_preparation and word.isalpha() and word.islower()
            for word in words
        ]
        fallback_ids = iter(
            self._pack([word for word, plain in zip(words, is_plain) if not plain])
        )

        def encode_plain(word: bytes) -> bytes:
            return array(
                typecode, [token.id for token in tokenize(word.decode())]
            ).tobytes()

        return [
            encode_plain(word) if plain else next(fallback_ids)
            for word, plain in zip(words, is_plain)
        ]

    def _pack(self, texts: list[bytes]) -> list[bytes]:
        decoded = [text.decode(errors="replace") for text in texts]
        return [
            array(self._id_type.char, encoded.ids).tobytes()
            for start in range(0, len(decoded), 256)
            for encoded in self._tokenizer.encode_batch_fast(
                decoded[start : start + 256], add_special_tokens=False
            )
        ]


def _preserves_plain_words(tokenizer: Tokenizer) -> bool:
    """Check that no added token, normalizer or pre-tokenizer changes or splits an a-z word."""
    word = ascii_lowercase
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        not any(
            token.content.isalpha()
            for token in tokenizer.get_added_tokens_decoder().values()
        )
        and (normalizer is None or normalizer.normalize_str(word) == word)
        and (
            pre_tokenizer is None
            or pre_tokenizer.pre_tokenize_str(word) == [(word, (0, len(word)))]
        )
    )


def _lowercases_letters(tokenizer: Tokenizer) -> bool:
    return _pre_tokenize(tokenizer, ascii_letters) == [ascii_letters.lower()]


def _find_separable_punctuation(tokenizer: Tokenizer) -> bytes:
    """Return the ASCII punctuation that encodes the same after a letter as in isolation."""
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    word_pieces = _pre_tokenize(tokenizer, ascii_lowercase)
    return "".join(
        char
        for char in punctuation
        if not any(token.single_word or char in token.content for token in added_tokens)
        and _pre_tokenize(tokenizer, ascii_lowercase + char) == [*word_pieces, char]
        and _pre_tokenize(tokenizer, char) == [char]
    ).encode()


def _pre_tokenize(tokenizer: Tokenizer, text: str) -> list[str]:
    """Normalize and pre-tokenize `text`, assuming it contains no added tokens."""
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    text = text if normalizer is None else normalizer.normalize_str(text)
    return (
        [text]
        if pre_tokenizer is None
        else [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
    )


def _offsets(values: pa.Array) -> np.ndarray:
    """Return the byte offsets of an Arrow large binary or large string array."""
    return np.frombuffer(
        values.buffers()[1], np.int64, len(values) + 1, 8 * values.offset
    )


def _split_at_offsets(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an array over the data buffer of `values` using new `offsets`."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(offsets)), values.buffers()[2]]
    return pa.Array.from_buffers(values.type, len(offsets) - 1, buffers)


def _write_frames(
    writer: SeekableWriter, ids: np.ndarray, bounds: np.ndarray, frame_tokens: int
) -> tuple[np.ndarray, np.ndarray]:
    """Write whole documents in frames of about `frame_tokens`; return their frames and offsets."""
    starts = bounds[:-1]
    frames = np.empty(len(starts), np.int32)
    offsets = starts.copy()
    split_indices = np.flatnonzero(np.diff(starts // frame_tokens, prepend=-1)).tolist()
    for first, end in pairwise([*split_indices, len(starts)]):
        frames[first:end] = writer.add(ids[bounds[first] : bounds[end]].tobytes())
        offsets[first:end] -= bounds[first]
    return frames, offsets


def _with_global_offsets(index: DataFrame) -> DataFrame:
    """Convert `start` from a shard-local to a global offset. The window has one row per shard."""
    shard_sizes = index.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    shard_offset = F.sum("size").over(Window.orderBy("shard")) - col("size")
    joined = index.join(
        shard_sizes.select("shard", shard_offset.alias("earlier")), "shard"
    )
    return joined.withColumn("start", col("start") + col("earlier")).select(
        *index.columns
    )


def _slice_documents(frame: bytes, entries: list[dict]) -> pa.RecordBatch:
    ids = np.frombuffer(frame, f"<u{entries[0]['id_bytes']}").astype("<u4")
    columns = {
        name: pa.array([entry[name] for entry in entries], pa.int64())
        for name in ("doc_id", "start", "n_tokens")
    }
    packed = [
        ids[entry["frame_offset"] :][: entry["n_tokens"]].tobytes() for entry in entries
    ]
    return pa.record_batch(columns | {"ids": pa.array(packed, pa.binary())})
