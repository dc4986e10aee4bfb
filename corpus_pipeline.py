"""From raw documents to token shards: filter, de-duplicate, decontaminate, mix and encode.

Each stage takes the Spark session, the output of the previous stage, and the data directory that
contains the labels and the benchmark. To run the full pipeline:

    spark-submit corpus_pipeline.py DATA_FOLDER TOKEN_STORE
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from forecourt.llm import jobs
from forecourt.llm.decontamination import drop_contaminated
from forecourt.llm.frames import read_corpus, stored
from forecourt.llm.jaccard_join import drop_near_duplicates
from forecourt.llm.mixing import mix_sources


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return jobs.quality_classifier(docs, sf_dir).keep_good(
        docs, jobs.DEFAULT_QUALITY_THRESHOLD
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Copies keep their `doc_id`."""
    return mix_sources(docs, jobs.DEFAULT_SOURCE_WEIGHTS)


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the token shards and return each document's location, length and checksum."""
    return jobs.export_tokens(docs, out_dir)


STAGES = [
    ("quality_classifier", filter_quality),
    ("ngram_jaccard_join", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_shards", encode),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet.

    The token store is written to `out_dir`, or by default to a new folder in the shared directory.
    """
    *upstream_stages, (_, final_stage) = STAGES
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in upstream_stages:
        docs = stored(stage(spark, docs, sf_dir))
    return stored(final_stage(spark, docs, sf_dir, out_dir))


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    written = run(
        SparkSession.builder.appName("corpus pipeline").getOrCreate(), *sys.argv[1:]
    )
    written.selectExpr("count(*) AS n_documents", "sum(n_tokens) AS n_tokens").show()
