"""Jobs that run the corpus operators on the tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2

from forecourt.llm.archive import ContentArchive
from forecourt.llm.decontamination import flag_contaminated
from forecourt.llm.frames import read_corpus
from forecourt.llm.jaccard_join import JaccardJoin, SimilarityConfig
from forecourt.llm.line_dedup import EditDistanceConfig, drop_duplicate_lines
from forecourt.llm.mixing import Weights, cycling_weights, plan_mix
from forecourt.llm.quality_classifier import QualityClassifier
from forecourt.llm.quality_rules import apply_quality_rules, learn_quality_rules
from forecourt.llm.token_shards import (
    TokenizerConfig,
    read_token_shards,
    write_token_shards,
)
from forecourt.llm.warc import extract_header_field, extract_page_id, build_warc_records
from forecourt.sources.storage import output_folder

DEFAULT_QUALITY_THRESHOLD = 0.3
DEFAULT_SOURCE_WEIGHTS = cycling_weights((1, 2, 3))


def token_shards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token shards and return each one's offset, length and checksum."""
    return export_tokens(
        read_corpus(spark, data_dir, "documents"), out_dir, tokenizer_dir
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item."""
    documents, benchmark = (
        read_corpus(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    return flag_contaminated(documents, benchmark)


def line_dedup(spark: SparkSession, data_dir: str, max_edits: int = 1) -> DataFrame:
    """Return each text with exact and near-duplicates of earlier lines removed."""
    return drop_duplicate_lines(
        read_corpus(spark, data_dir, "documents"), EditDistanceConfig(max_edits)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against fixed rules and rules learned from the quality labels."""
    documents = read_corpus(spark, data_dir, "documents")
    rules = learn_quality_rules(documents, _read_training_labels(spark, data_dir))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    results = apply_quality_rules(documents, rules)
    return results.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def near_duplicate_components(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, threshold: float = 0.85
) -> DataFrame:
    """Cluster documents into connected components of near-duplicates."""
    documents = read_corpus(spark, data_dir, "documents")
    return JaccardJoin.of(
        documents, SimilarityConfig(shingle_words, threshold)
    ).components()


def source_mix(
    spark: SparkSession, data_dir: str, weights: Weights = DEFAULT_SOURCE_WEIGHTS
) -> DataFrame:
    """Compute how many times to sample each document so sources reach their target word shares."""
    return plan_mix(read_corpus(spark, data_dir, "documents"), weights)


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_QUALITY_THRESHOLD
) -> DataFrame:
    """Score each document's quality and flag those in the holdout set."""
    documents = read_corpus(spark, data_dir, "documents")
    scores = quality_classifier(documents, data_dir).scores(documents)
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", _is_holdout().alias("held_out"), "score", predicted)


def page_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive all pages as WARC records, then read them back and return their metadata."""
    archive = ContentArchive(spark, output_folder(spark, out_dir, "page_archive"))
    archive.write(build_warc_records(read_corpus(spark, data_dir, "pages")))
    return archive.read().select(
        extract_page_id(extract_header_field("WARC-Record-ID")).alias("page_id"),
        length("content").cast("long").alias("payload_bytes"),
        sha2("content", 256).alias("payload_digest"),
        extract_header_field("WARC-Type").alias("record_type"),
        extract_page_id(extract_header_field("WARC-Refers-To")).alias("refers_to"),
    )


def quality_classifier(documents: DataFrame, data_dir: str) -> QualityClassifier:
    """Train a classifier on `documents` and the labels in `data_dir`, excluding the holdout set."""
    return QualityClassifier.train(
        documents, _read_training_labels(documents.sparkSession, data_dir)
    )


def export_tokens(
    documents: DataFrame, out_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token shards and read back `doc_id`, `start`, `n_tokens` and `ids_crc32`.

    The vocabulary is loaded from `tokenizer_dir`, falling back to the TOKENIZER_DIR env variable.
    """
    spark = documents.sparkSession
    vocab_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    tokenizer_config = TokenizerConfig(
        f"{vocab_dir}/word_bpe_49k.json", end_id=1, wordwise=True
    )
    path = output_folder(spark, out_dir, "token_shards")
    write_token_shards(documents, path, tokenizer_config)
    tokens = read_token_shards(spark, path)
    return tokens.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def _is_holdout() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = read_corpus(spark, data_dir, "labels")
    return labels.filter(~_is_holdout()).selectExpr("doc_id", "quality AS label")
