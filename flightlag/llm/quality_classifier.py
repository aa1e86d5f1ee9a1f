"""Score document quality from passage features, using a model trained on document-level labels."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlag.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    to_list_array,
    lengths_to_offsets,
)
from flightlag.llm.attention import AttentionModel, Bags, TrainingConfig
from flightlag.llm.documents import doc_id, text_or_empty
from flightlag.llm.passages import N_FEATURES, extract_passage_features
from flightlag.llm.tasks import Columns, map_batches, split_batches
from flightlag.llm.workspace import workspace

_EXAMPLE_SCHEMA = "draw long, label double, n_passages long, features binary"


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted attention model and the passage length used to train it."""

    model: AttentionModel
    passage_words: int

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_documents: int = 10_000,
        max_passages: int = 100_000,
        passage_words: int = 64,
        training: TrainingConfig = TrainingConfig(),
    ) -> "QualityClassifier":
        """Train a classifier on ``labels`` (doc_id, and ``label`` 0 or 1) and the matching documents.

        The model is trained on the driver, on a deterministic random sample of at most ``max_documents`` whole
        documents and ``max_passages`` total passages, about 40 MB by default. Labels that are null, have a null id
        or match no document are ignored. Multiple labels for one id are averaged. Duplicate rows count once.
        """
        valid_labels = (
            labels.select(doc_id(), F.col("label").cast("double"))
            .dropna()
            .where(F.col("label").between(0, 1))
        )
        mean_labels = valid_labels.groupBy("doc_id").agg(F.avg("label").alias("label"))
        matched_labels = mean_labels.join(
            documents.select(doc_id()).distinct(), "doc_id"
        )
        sampled_labels = matched_labels.orderBy(
            F.xxhash64(F.lit(training.seed), "doc_id")
        ).limit(max_documents)
        labeled_texts = documents.select(doc_id(), text_or_empty()).join(
            F.broadcast(sampled_labels), "doc_id"
        )
        keyed_texts = labeled_texts.select(
            F.xxhash64(F.lit(training.seed), "doc_id", "text").alias("draw"),
            "label",
            "text",
        )
        with workspace(documents.sparkSession, "quality-examples") as work:
            examples = work.store(
                map_batches(
                    keyed_texts,
                    partial(_extract_features, passage_words),
                    _EXAMPLE_SCHEMA,
                )
            )
            sample = (
                _limit_examples(examples, max_documents, max_passages)
                .toArrow()
                .sort_by("draw")
            )
        features = (
            to_byte_buffer(sample["features"].combine_chunks())[0]
            .view(np.float32)
            .reshape(-1, N_FEATURES)
        )
        bags = Bags(features, lengths_to_offsets(sample["n_passages"].to_numpy()))
        return cls(
            AttentionModel.fit(bags, sample["label"].to_numpy(), training),
            passage_words,
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return doc_id, ``score`` (the probability of label 1) and per-passage ``attention`` for each input row.

        The score depends only on the text, which is never truncated. Null text is treated as empty. No shuffle occurs.
        """
        texts = documents.select(doc_id(), text_or_empty())
        return map_batches(
            texts, self._score, "doc_id long, score double, attention array<float>"
        )

    def _score(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches, "text"):
            bags = extract_passage_features(batch["text"], self.passage_words)
            scores, attention = self.model.predict(bags)
            yield batch["doc_id"], scores, to_list_array(
                attention.astype(np.float32), bags.offsets
            )


def _extract_features(
    passage_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in split_batches(batches, "text"):
        bags = extract_passage_features(batch["text"], passage_words)
        features = to_binary_array(bags.features.ravel(), bags.offsets * N_FEATURES)
        yield batch["draw"], batch["label"], np.diff(bags.offsets), features


def _limit_examples(
    examples: DataFrame, max_documents: int, max_passages: int
) -> DataFrame:
    """Return the examples with the lowest sampling hashes (``draw``), up to the document and passage limits."""
    eligible = examples.where(F.col("n_passages") <= max_passages).dropDuplicates(
        ["draw"]
    )
    passage_counts = (
        eligible.select("draw", "n_passages")
        .orderBy("draw")
        .limit(max_documents)
        .collect()
    )
    sample_size = np.searchsorted(
        np.cumsum([row.n_passages for row in passage_counts]), max_passages, "right"
    )
    return (
        eligible.where(F.col("draw") <= passage_counts[sample_size - 1].draw)
        if sample_size
        else eligible.limit(0)
    )
