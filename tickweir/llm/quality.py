"""A document quality classifier based on learned subword embeddings.

Words, word bigrams and character n-grams are hashed into an embedding table. A document is the mean
of its embeddings, and a softmax layer gives the probability that it is good (Joulin et al., "Bag of
Tricks for Efficient Text Classification"). Case and punctuation are preserved because both help
identify low-quality text.

Training is stochastic gradient descent on a bounded sample. Scoring is one pass without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tickweir.functions.columns import ColumnOrName
from tickweir.llm.staging import materialize
from tickweir.llm.texts import (
    GOLDEN_RATIO_64,
    PART_SIZE,
    map_texts,
    text_or_empty,
    word_hashes,
)

DEFAULT_QUALITY_THRESHOLD = 0.5


@dataclass(frozen=True)
class QualitySettings:
    """Model and training hyperparameters.

    ``max_examples`` and ``max_characters`` bound the training sample, and therefore training
    memory, which is at most about 30 bytes per character. Texts longer than 1/16 of
    ``max_characters`` are excluded so that they do not dominate the sample.
    """

    bucket_bits: int = 19
    dimensions: int = 8
    character_grams: tuple[int, ...] = (1, 2, 3)
    epochs: int = 8
    learning_rate: float = 0.3
    max_examples: int = 10_000
    max_characters: int = 24_000_000
    seed: int = 0


class _Example(NamedTuple):
    """A training example: distinct feature buckets, their relative frequencies and a label."""

    buckets: np.ndarray
    shares: np.ndarray
    label: float


@dataclass(frozen=True)
class QualityModel:
    """One embedding per hash bucket, and an output layer for the two classes (bad, good)."""

    settings: QualitySettings
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def scores(self, texts: Iterator[str]) -> Iterator[float]:
        """Yield the probability that each text is good."""
        # The output layer is linear, so it can be applied to the embeddings before averaging.
        bucket_logits = self.embeddings @ (self.output[:, 1] - self.output[:, 0])
        for text in texts:
            total, count = 0.0, 0
            for buckets in _feature_buckets(text, self.settings):
                total += float(bucket_logits.take(buckets).sum())
                count += len(buckets)
            yield float(_softmax(self.bias + [0.0, total / max(count, 1)])[1])


def quality_score(model: QualityModel, text: ColumnOrName) -> Column:
    """Score the full text from 0 (bad) to 1 (good). Null or empty text is scored on bias alone."""
    return map_texts(model.scores, pa.float64(), text)


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = DEFAULT_QUALITY_THRESHOLD
) -> DataFrame:
    """Keep rows whose ``text`` scores at least ``threshold``, preserving duplicates and schema."""
    return docs.filter(quality_score(model, "text") >= threshold)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Train on ``docs`` (doc_id, text) and ``labels`` (doc_id, quality: 1 good or 0 bad).

    Other columns, null ids and null labels are ignored. Multiple labels for a document are
    averaged, and a duplicated id uses its lexicographically smallest text. With no examples, every
    text scores 0.5. Training is deterministic regardless of how the input is partitioned.
    """
    examples = [
        _build_example(*row, settings)
        for row in _sample_examples(docs, labels, settings)
    ]
    rng = np.random.default_rng(settings.seed)
    model = QualityModel(
        settings,
        embeddings=np.zeros(
            (1 << settings.bucket_bits, settings.dimensions), np.float32
        ),
        output=rng.normal(
            0, settings.dimensions**-0.5, (settings.dimensions, 2)
        ).astype("f4"),
        bias=np.zeros(2),
    )
    indices = np.concatenate(
        [rng.permutation(len(examples)) for _ in range(settings.epochs)]
    )
    for step, index in enumerate(indices):
        _sgd_step(
            model, examples[index], settings.learning_rate * (1 - step / len(indices))
        )
    return model


def _sample_examples(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings
) -> list[Row]:
    """Collect untruncated labelled texts in hash order, up to the example or character limit."""
    sort_keys = [F.xxhash64("doc_id", F.lit(settings.seed)), "doc_id"]
    sampled_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(*sort_keys)
        .limit(settings.max_examples)
    )
    texts = (
        docs.select("doc_id", text_or_empty("text").alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .withColumn("length", F.length("text"))
    )
    texts = materialize(
        texts.filter(F.col("length") <= settings.max_characters // 16), "examples"
    )
    # An unpartitioned window runs in a single task, so give it the lengths without the texts.
    running_total = F.sum("length").over(Window.orderBy(*sort_keys)).alias("so_far")
    selected = texts.select("doc_id", running_total).filter(
        F.col("so_far") <= settings.max_characters
    )
    sample = texts.join(F.broadcast(selected), "doc_id")
    return sample.orderBy(*sort_keys).select("text", "label").collect()


def _feature_buckets(text: str, settings: QualitySettings) -> Iterator[np.ndarray]:
    """Yield the hash buckets of all words, word bigrams and character n-grams, chunk by chunk."""
    for start in range(0, len(text), PART_SIZE):
        chunk = f" {text[start : start + PART_SIZE]} "
        words = word_hashes(chunk.encode())
        # Hashing a bigram by its difference maps all repeated words ("buy buy") to one bucket.
        hashes = [words, words[1:] - words[:-1]]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4").astype(np.uint64)
        ngrams = np.zeros(len(code_points) + 1, np.uint64)
        for size in range(1, max(settings.character_grams) + 1):
            ngrams = (ngrams[:-1] ^ code_points[size - 1 :]) * GOLDEN_RATIO_64
            if size in settings.character_grams:
                hashes.append(ngrams)
        yield (np.concatenate(hashes) >> np.uint64(64 - settings.bucket_bits)).view(
            np.int64
        )


def _build_example(text: str, label: float, settings: QualitySettings) -> _Example:
    features = np.concatenate(
        [np.empty(0, np.int64), *_feature_buckets(text, settings)]
    )
    buckets, counts = np.unique(features.astype(np.int32), return_counts=True)
    return _Example(buckets, (counts / max(len(features), 1)).astype(np.float32), label)


def _sgd_step(model: QualityModel, example: _Example, learning_rate: float) -> None:
    """Update ``model`` in place with one gradient step on an example's cross-entropy loss."""
    buckets, weights, label = example
    vectors = model.embeddings.take(buckets, axis=0)
    mean = weights @ vectors
    error = [1 - label, label] - _softmax(mean @ model.output + model.bias)
    step = (learning_rate * error).astype(np.float32)
    if len(buckets):
        # Averaging dilutes the gradient, so rescale it to weight long and short texts equally.
        scaled_weights = weights / (weights @ weights)
        model.embeddings[buckets] = vectors + np.outer(
            scaled_weights, model.output @ step
        )
    model.output[:] += np.outer(mean, step)
    model.bias[:] += step


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()
