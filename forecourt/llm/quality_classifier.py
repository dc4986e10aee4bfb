"""Document quality scoring with a small MLP over pooled random-indexing word vectors.

Scores depend only on the text. Null or empty text pools to a zero vector and is scored normally, as
are duplicate rows and rows with a null ID. Without usable labels, every text scores 0.5.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from forecourt.llm.batches import to_list_array, slice_batches
from forecourt.llm.frames import sample_labelled_texts
from forecourt.llm.network import MlpClassifier, fit_network
from forecourt.llm.random_indexing import WordVectors, learn_word_vectors


@dataclass(frozen=True)
class QualityClassifier:
    """A fixed-size model (8 MB by default) consisting of word vectors and an MLP."""

    vectors: WordVectors
    network: MlpClassifier

    @classmethod
    def train(
        cls, documents: DataFrame, labels: DataFrame, max_examples: int = 20_000
    ) -> "QualityClassifier":
        """Learn word vectors from all `documents`, then train the network on `labels`.

        `labels` has `doc_id` and `label` (1 = high quality). At most `max_examples` are used.
        """
        vectors = learn_word_vectors(documents)
        broadcast_table = documents.sparkSession.sparkContext.broadcast(vectors.table)

        def pool_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                pooled = to_list_array(
                    list(WordVectors(broadcast_table.value).pool(batch["text"]))
                )
                yield batch.select(["doc_id", "label"]).append_column("pooled", pooled)

        texts = sample_labelled_texts(documents, labels, max_examples)
        examples = (
            texts.selectExpr("bigint(doc_id) AS doc_id", "int(label) AS label", "text")
            .mapInArrow(pool_batches, "doc_id bigint, label int, pooled array<float>")
            .toArrow()
            .sort_by("doc_id")
        )
        features = examples["pooled"].combine_chunks().flatten().to_numpy()
        features = features.reshape(-1, vectors.n_features)
        return cls(vectors, fit_network(features, examples["label"].to_numpy()))

    def scores(self, documents: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and `score`, the probability that its text is high quality."""
        score_batches = self._scorer(documents)

        def with_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, scores in score_batches(batches):
                yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

        texts = documents.selectExpr("bigint(doc_id) AS doc_id", "text")
        return texts.mapInArrow(with_scores, "doc_id bigint, score double")

    def keep_good(self, documents: DataFrame, threshold: float) -> DataFrame:
        """Filter `documents` to rows scoring at least `threshold`, preserving all columns."""
        score_batches = self._scorer(documents)

        def filter_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                batch.filter(scores >= threshold)
                for batch, scores in score_batches(batches)
            )

        return documents.mapInArrow(filter_batches, documents.schema)

    def _scorer(self, documents: DataFrame) -> Callable:
        """Build an executor-side function that slices batches and yields (slice, scores) pairs."""
        broadcast_table = documents.sparkSession.sparkContext.broadcast(
            self.vectors.table
        )
        network = self.network

        def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for batch in slice_batches(batches):
                yield batch, network.probabilities(
                    WordVectors(broadcast_table.value).pool(batch["text"])
                )

        return score_batches
