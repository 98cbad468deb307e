"""A text classifier based on supervised subword embeddings.

Each word and character n-gram is hashed to a row of an embedding table. A document's embeddings are
mean-pooled and passed to a softmax layer to produce class probabilities. Both layers are trained
with stochastic gradient descent (SGD) on parallel shards, followed by model averaging.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyloom.llm.steps import checkpoint
from studyloom.llm.vector_sums import SLICE_SCHEMA, mean_vector, to_weighted_slices
from studyloom.llm.words import Words, blocks, map_blocks, mix, encode_utf8
from studyloom.sources.scratch import scratch_scope

# Two embedding rows are reserved: an end-of-document marker and a marker for repeated text, which
# a bag of n-grams cannot otherwise represent.
_END_ROW = 0
_REPEAT_ROW = 1
_HASHED_ROWS_START = 2
_REPEAT_WORDS = 4


@dataclass(frozen=True)
class ClassifierSettings:
    """Model architecture and training hyperparameters.

    ``max_examples`` caps the number of training documents, which are sampled by a hash of their id.
    Training runs for ``averagings`` rounds, with ``steps`` updates per shard in each round.
    """

    classes: int = 2
    hash_bits: int = 18
    dimensions: int = 8
    ngram_sizes: tuple[int, ...] = (2, 3, 4)
    max_examples: int = 20_000
    shard_examples: int = 2_500
    steps: int = 5_000
    averagings: int = 3
    learning_rate: float = 0.2
    seed: int = 0

    def layers(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedding table and softmax layer as views of the flat weight vector."""
        rows = weights.reshape(-1, self.dimensions)
        return rows[: -self.classes], rows[-self.classes :]


@dataclass(frozen=True)
class Classifier:
    """A trained model. Its size depends only on the settings."""

    settings: ClassifierSettings
    weights: np.ndarray


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    settings: ClassifierSettings = ClassifierSettings(),
) -> Classifier:
    """Train a classifier on the full text of the documents in ``labels`` (``doc_id``, ``label``).

    Labels that are null, out of range or have no matching document are ignored. Duplicate rows
    count as one example. With no examples, the model predicts uniform class probabilities.
    """
    sampled_labels = (
        labels.select("doc_id", F.col("label").cast("int"))
        .filter(F.col("label").between(0, settings.classes - 1))
        .distinct()
        .orderBy(F.xxhash64("doc_id", F.lit(settings.seed)), "doc_id", "label")
        .limit(settings.max_examples)
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    weights = _init_weights(settings)
    with scratch_scope(docs.sparkSession):
        examples = checkpoint(
            labelled.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
        )
        n_shards = ceil(examples.count() / settings.shard_examples)
        for round_idx in range(settings.averagings if n_shards else 0):
            weights = _train_shards(examples, n_shards, weights, round_idx, settings)
    return Classifier(settings, weights)


def classify(docs: DataFrame, model: Classifier) -> DataFrame:
    """Return each row's ``doc_id`` and class ``probabilities``, predicted from its text only.

    Null text is scored as an empty string. Rows are scored independently, regardless of their ids.
    """
    settings = model.settings
    embeddings, output_layer = settings.layers(model.weights)
    # The model is linear, so each embedding's contribution to the logits can be precomputed.
    contributions = docs.sparkSession.sparkContext.broadcast(
        output_layer @ embeddings.T
    )

    def score_batch(batch: pa.RecordBatch) -> list:
        logit_table = contributions.value
        logits = [
            logit_table.take(indices, axis=1).mean(axis=1, dtype=np.float64)
            for indices in _embedding_indices(batch["text"], settings)
        ]
        return [batch["doc_id"], [_softmax(row) for row in logits]]

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return map_blocks(texts, score_batch, "doc_id long, probabilities array<double>")


def _init_weights(settings: ClassifierSettings) -> np.ndarray:
    """Initialize weights with zero embeddings, so that unseen n-grams contribute no signal."""
    n_rows = _HASHED_ROWS_START + (1 << settings.hash_bits) + settings.classes
    weights = np.zeros(n_rows * settings.dimensions, np.float32)
    _, output_layer = settings.layers(weights)
    rng = np.random.default_rng(settings.seed)
    output_layer[:] = rng.normal(0, settings.dimensions**-0.5, output_layer.shape)
    return weights


def _train_shards(
    examples: DataFrame,
    n_shards: int,
    weights: np.ndarray,
    round_idx: int,
    settings: ClassifierSettings,
) -> np.ndarray:
    broadcast_weights = examples.sparkSession.sparkContext.broadcast(weights)

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bags = {}
        for batch in blocks(batches):
            keys = zip(
                batch["doc_id"].to_pylist(), batch["label"].to_pylist(), strict=True
            )
            for key, indices in zip(
                keys, _embedding_indices(batch["text"], settings), strict=True
            ):
                unique_indices, counts = np.unique(indices, return_counts=True)
                bags[key] = (
                    unique_indices,
                    (counts / len(indices)).astype(np.float32),
                    key[1],
                )
        shard_weights = _run_sgd(
            broadcast_weights.value.copy(),
            [bags[key] for key in sorted(bags)],
            round_idx,
            settings,
        )
        yield to_weighted_slices(shard_weights, len(bags))

    sharded = examples.withColumn("shard", F.pmod(F.hash("doc_id"), F.lit(n_shards)))
    mean_weights = mean_vector(
        sharded.groupBy("shard").applyInArrow(train_shard, SLICE_SCHEMA), weights
    )
    broadcast_weights.destroy()
    return mean_weights


def _run_sgd(
    weights: np.ndarray, bags: list[tuple], round_idx: int, settings: ClassifierSettings
) -> np.ndarray:
    """Run per-example SGD over shuffled epochs, with linear learning rate decay across all rounds."""
    embeddings, output_layer = settings.layers(weights)
    rng = np.random.default_rng([settings.seed, round_idx])
    epochs = [
        rng.permutation(len(bags)) for _ in range(ceil(settings.steps / len(bags)))
    ]
    order = np.concatenate(epochs)
    for step, example_idx in enumerate(order):
        indices, freqs, label = bags[example_idx]
        lr = settings.learning_rate * (
            1 - (round_idx + step / len(order)) / settings.averagings
        )
        vectors = embeddings.take(indices, axis=0)
        pooled = freqs @ vectors
        error = _softmax(output_layer @ pooled)
        error[label] -= 1
        # Scale the update so the pooled embedding's step size is independent of document length.
        embeddings[indices] = vectors - np.outer(
            freqs * (lr / (freqs @ freqs)), error @ output_layer
        )
        output_layer -= lr / (1 + pooled @ pooled) * np.outer(error, pooled)
    return weights


def _embedding_indices(
    texts: pa.Array, settings: ClassifierSettings
) -> Iterator[np.ndarray]:
    """Yield the embedding table indices of each text's features."""
    encoded = encode_utf8(texts)
    words = Words(encoded)
    positions = np.arange(len(words.starts))
    hashes_by_text = np.split(words.hashes(positions, positions + 1), words.first[1:-1])
    repeat_bytes = words.in_repeated_window(_REPEAT_WORDS) * (words.ends - words.starts)
    for text, word_hashes, n_repeat_bytes in zip(
        encoded, hashes_by_text, words.sum_by_text(repeat_bytes), strict=True
    ):
        hashes = np.concatenate(
            [word_hashes, *_ngram_hashes(text, settings.ngram_sizes)]
        )
        buckets = (hashes >> np.uint64(64 - settings.hash_bits)).astype(np.int32)
        markers = np.repeat(np.int32([_END_ROW, _REPEAT_ROW]), [1, n_repeat_bytes])
        yield np.concatenate([buckets + _HASHED_ROWS_START, markers])


def _ngram_hashes(text: bytes, sizes: tuple[int, ...]) -> Iterator[np.ndarray]:
    """Yield hashes of code point n-grams, representing each word boundary as a single space."""
    padded = b" ".join([b"", *text.split(), b""]).decode(errors="replace")
    code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4").astype(np.uint64)
    hashes = mix(code_points)
    for size in range(1, max(sizes) + 1):
        if size in sizes:
            yield hashes
        hashes = (hashes[:-1] + code_points[size:]) * np.uint64(0x9E3779B97F4A7C15)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()
