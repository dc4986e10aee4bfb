import io
import os
import random
import zlib
from itertools import pairwise, product
from pathlib import Path
from string import punctuation
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark import TaskContext
from pyspark.errors import PythonException
from tokenizers import AddedToken, Tokenizer, normalizers, pre_tokenizers

from forecourt.llm.jobs import token_shards
from forecourt.llm.seekable import CorruptFileError, SeekableReader, SeekableWriter
from forecourt.llm.token_shards import (
    TokenizerConfig,
    _Encoder,
    read_token_shards,
    write_token_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    random_words,
    table_rows,
)


def vocabulary(name: str = "word_bpe_49k.json") -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


def expected_tokens(rows, config: TokenizerConfig) -> list[tuple]:
    tokenizer = Tokenizer.from_file(config.tokenizer_file)
    start = 0
    result = []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            config.end_id,
        ]
        result.append((doc_id, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    return result


def test_sample_corpus_matches_full_text_encoding(spark, corpus):
    texts = table_rows(corpus, "documents", "doc_id", "text")
    expected = expected_tokens(texts, TokenizerConfig(vocabulary(), 1))
    assert to_multiset(token_shards(spark, corpus)) == to_multiset(
        (*row[:3], zlib.crc32(row[3])) for row in expected
    )


@pytest.mark.parametrize(
    "name, end_id, wordwise",
    [("word_bpe_49k.json", 1, True), ("byte_bpe_50k.json", 70_000, False)],
)
def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, tmp_path, name, end_id, wordwise
):
    texts = [
        *EDGE_CASE_TEXTS,
        "it 's ΟΔΟΣ e \u0301 İx\x1fy\x85z a<|endoftext|>b <| endoftext|>",
        " ".join(random_words(random.Random(1), 60_000)),
        "x" * 3000,
    ]
    rows = [(7 - 3 * n, text) for n, text in enumerate(texts)]
    rows += [(None, "no id"), (1 << 62, "twice"), (1 << 62, "twice")]
    config = TokenizerConfig(vocabulary(name), end_id, wordwise)
    path = f"file:{tmp_path}/a store"
    write_token_shards(documents(spark, rows), path, config, frame_tokens=8)
    assert to_multiset(read_token_shards(spark, path)) == to_multiset(
        expected_tokens(rows, config)
    )


def assert_same_ids_by_word(tokenizer, *batches: list[str]) -> None:
    encoder = _Encoder(tokenizer, TokenizerConfig(vocabulary(), 1, wordwise=True))
    for texts in batches:
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_encodes_word_once_regardless_of_case_and_trailing_punctuation():
    tokenizer = Mock(wraps=Tokenizer.from_file(vocabulary()))
    stems = ["gearbox", "mileage", "sunroof"]
    suffixes = ["", ",", ".", "?!"]
    variants = product(stems, (str.lower, str.title, str.upper), suffixes)
    assert_same_ids_by_word(
        tokenizer,
        *([apply_case(stem) + suffix] for stem, apply_case, suffix in variants),
    )
    batch_inputs = [
        text for call in tokenizer.encode_batch_fast.mock_calls for text in call.args[0]
    ]
    assert sorted(batch_inputs) == suffixes
    assert sorted(call.args[0] for call in tokenizer.model.tokenize.mock_calls) == stems


@pytest.mark.parametrize(
    "change",
    [
        lambda tokenizer: None,
        lambda tokenizer: setattr(tokenizer, "normalizer", normalizers.NFC()),
        lambda tokenizer: setattr(
            tokenizer, "pre_tokenizer", pre_tokenizers.Whitespace()
        ),
        lambda tokenizer: setattr(
            tokenizer, "pre_tokenizer", pre_tokenizers.WhitespaceSplit()
        ),
        lambda tokenizer: tokenizer.add_special_tokens(["car!", "The"]),
        lambda tokenizer: tokenizer.add_tokens([AddedToken("7s", single_word=True)]),
    ],
    ids=[
        "as given",
        "cased",
        "keeps underscores",
        "keeps marks",
        "added words",
        "whole words",
    ],
)
def test_mixed_case_and_punctuation_match_full_text_encoding(change):
    tokenizer = Tokenizer.from_file(vocabulary())
    rng = random.Random(3)
    change(tokenizer)
    # Synthetic fuzz input; the text is intentionally garbled.
    word_parts = [
        "car",
        "The",
        "J",
        "s",
        "ll",
        "7",
        "é",
        "İ",
        "Σ",
        "ß",
        "车",
        "\u030c",
        "\u0338",
    ]
    fragments = [
        *punctuation,
        *word_parts * 3,
        *" " * 15,
        *"''\xa0\x1f",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    assert_same_ids_by_word(
        tokenizer, ["".join(rng.choices(fragments, k=40)) for _ in range(2000)]
    )


def test_encodes_correctly_when_word_cache_is_full(monkeypatch):
    monkeypatch.setattr("forecourt.llm.token_shards._MAX_REMEMBERED_WORDS", 2)
    batches = [
        [""],
        ["One car."],
        [" ", ""],
        ["\xa0"],
        ["Two cars, one van."],
        ["van two ONE"],
    ]
    assert_same_ids_by_word(Tokenizer.from_file(vocabulary()), *batches)


def test_encodes_invalid_utf8_as_replacement_characters():
    # Synthetic input with intentionally invalid UTF-8.
    text = b"Caf\xc3, \xffCar! \xe2\x82 Van.\x80"
    tokenizer = Tokenizer.from_file(vocabulary())
    encoder = _Encoder(tokenizer, TokenizerConfig(vocabulary(), 1, wordwise=True))
    ids, _ = encoder.encode(pa.array([text]).view(pa.string()))
    expected = tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False)
    assert ids.tolist() == [*expected.ids, 1]


def test_reads_only_frames_of_requested_documents(spark, out):
    rng = random.Random(2)
    rows = [(n, " ".join(random_words(rng, 50))) for n in range(200)]
    config = TokenizerConfig(vocabulary(), 1, wordwise=True)
    write_token_shards(documents(spark, rows), out, config, frame_tokens=500)
    expected = expected_tokens(rows, config)
    shards = sorted(Path(out, "shards").iterdir())

    compressed = io.BytesIO(b"".join(shard.read_bytes() for shard in shards))
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    assert np.frombuffer(decompressed, "<u2").astype("<u4").tobytes() == b"".join(
        r[3] for r in expected
    )

    # Deliberately corrupt the first frame and simulate an orphaned shard from a failed task.
    corrupted = bytearray(shards[0].read_bytes())
    corrupted[100] ^= 1
    shards[0].write_bytes(corrupted)
    Path(out, "shards", "part-0000000-lost.tokens.zst").write_bytes(b"half a file")
    doc_ids_df = spark.createDataFrame([(20,), (199,), (999,)], "doc_id bigint")
    assert to_multiset(read_token_shards(spark, out, doc_ids_df)) == to_multiset(
        [expected[20], expected[199]]
    )
    with pytest.raises(PythonException, match="frame 0"):
        read_token_shards(spark, out).collect()


def test_empty_table_round_trips(spark, out):
    write_token_shards(documents(spark, []), out, TokenizerConfig(vocabulary(), 1))
    assert read_token_shards(spark, out).collect() == []


def test_reader_validates_seek_table_and_checksums():
    file = io.BytesIO()
    writer = SeekableWriter(file)
    assert [writer.add(content) for content in (b"first", b"", b"third")] == [0, 1, 2]
    writer.finish()
    assert [SeekableReader(file).frame(n) for n in (2, 1, 0)] == [
        b"third",
        b"",
        b"first",
    ]
    with pytest.raises(CorruptFileError, match="checksum"):
        SeekableReader(io.BytesIO(file.getvalue().replace(b"third", b"thirt"))).frame(2)
    for truncated in (file.getvalue()[:-1], b""):
        with pytest.raises(CorruptFileError):
            SeekableReader(io.BytesIO(truncated))


def test_ignores_shards_from_failed_task_attempts(spark, out, monkeypatch):
    class FailingWriter(SeekableWriter):
        def finish(self) -> None:
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("worker lost")
            super().finish()

    monkeypatch.setattr("forecourt.llm.token_shards.SeekableWriter", FailingWriter)
    rows = [(n, f"text {n}") for n in range(40)]
    config = TokenizerConfig(vocabulary(), 1)
    write_token_shards(documents(spark, rows), out, config)
    n_committed = spark.read.parquet(f"{out}/index").select("shard").distinct().count()
    assert len(list(Path(out, "shards").iterdir())) == 2 * n_committed
    assert to_multiset(read_token_shards(spark, out)) == to_multiset(
        expected_tokens(rows, config)
    )
