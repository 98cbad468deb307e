"""Score documents by masked pseudo-likelihood using a bidirectional context-window network.

The model is class-based: each frequent word has its own class, and the rest are grouped by word
shape. The network predicts a masked word's class from the words on both sides. The word's
probability within that class comes from its count in the full corpus, even for rare words. A
document's score is the sum of these conditional log-probabilities.

Training runs for one epoch, split into several rounds. In each round, every task runs gradient
descent on its own partition from the same starting weights, and the results are averaged.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import prod

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyloom.llm.steps import checkpoint
from studyloom.llm.vector_sums import SLICE_SCHEMA, mean_vector, to_weighted_slices
from studyloom.llm.vocabulary import WordClasses, WordCounts, count_corpus_words
from studyloom.llm.words import Words, blocks, map_blocks, offsets, encode_utf8
from studyloom.operators.skew import salted_lookup_join

_SCORES_SCHEMA = "doc_id long, n_tokens long, log_likelihood double, rare array<long>"
# Initial probability for classes left empty because the corpus has too few words.
_EMPTY_CLASS_EPSILON = 1e-12


@dataclass(frozen=True)
class WindowSettings(WordClasses):
    """Network and training hyperparameters. ``reach`` is the number of context words per side."""

    reach: int = 2
    dimensions: int = 16
    hidden_units: int = 32
    batch_words: int = 1024
    averagings: int = 3
    learning_rate: float = 0.01
    seed: int = 0

    @property
    def layer_shapes(self) -> list[tuple[int, ...]]:
        """Shapes of the embedding table (last row is padding) and two dense layers with biases."""
        n_classes = self.shapes + self.predicted_tokens
        input_dim = 2 * self.reach * self.dimensions
        return [
            (self.shapes + self.embedded_tokens + 1, self.dimensions),
            (self.hidden_units, input_dim),
            (self.hidden_units, 1),
            (n_classes, self.hidden_units),
            (n_classes, 1),
        ]

    def layers(self, weights: np.ndarray) -> list[np.ndarray]:
        """Split a flat weight vector into per-layer views."""
        parts = np.split(
            weights, offsets([prod(shape) for shape in self.layer_shapes])[1:-1]
        )
        return [
            part.reshape(shape)
            for part, shape in zip(parts, self.layer_shapes, strict=True)
        ]


@dataclass(frozen=True)
class WindowModel:
    """A trained network and the word counts of its training corpus."""

    settings: WindowSettings
    counts: WordCounts
    weights: np.ndarray


def train_window_model(
    docs: DataFrame, settings: WindowSettings = WindowSettings()
) -> WindowModel:
    """Count the words in the corpus, then train for one epoch, using one shard per round.

    An empty corpus produces a model that assigns equal probability to all tokens.
    """
    counts = count_corpus_words(docs, settings)
    weights = _init_weights(counts.class_counts, settings)
    vocab_bc = docs.sparkSession.sparkContext.broadcast(counts.vocabulary)
    shard_id = F.pmod(
        F.xxhash64("text", F.lit(settings.seed)), F.lit(settings.averagings)
    )
    for round_idx in range(settings.averagings):
        weights = _train_round(
            docs.filter(shard_id == round_idx).select("text"),
            vocab_bc,
            weights,
            round_idx,
            settings,
        )
    vocab_bc.destroy()
    return WindowModel(settings, counts, weights)


def score_documents(docs: DataFrame, model: WindowModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``log_likelihood`` (in nats) and ``perplexity`` per row.

    A null or empty text has no tokens, a log-likelihood of 0 and a null perplexity. Rows are scored
    independently, even if their ids are null or duplicated.
    """
    settings, weights = model.settings, model.weights
    vocab_bc = docs.sparkSession.sparkContext.broadcast(model.counts.vocabulary)

    def score_batch(block: pa.RecordBatch) -> list:
        words = Words(encode_utf8(block["text"]))
        layers = settings.layers(weights)
        tokens = settings.tokens(words)
        entries, is_rare = vocab_bc.value.look_up(tokens)
        contexts = _build_contexts(words, entries["row"], settings)
        log_probs = entries["log_share"].astype(np.float64)
        for start in range(0, len(tokens), settings.batch_words):
            batch = slice(start, start + settings.batch_words)
            *_, probabilities = _forward(layers, contexts[batch])
            classes = entries["word_class"][batch]
            log_probs[batch] += np.log(probabilities[classes, np.arange(len(classes))])
        rare_tokens = pa.ListArray.from_arrays(
            offsets(is_rare)[words.first], tokens[is_rare]
        )
        return [
            block["doc_id"],
            words.counts,
            words.sum_by_text(log_probs),
            rare_tokens,
        ]

    scored = map_blocks(
        docs.select(F.col("doc_id").cast("long"), "text"), score_batch, _SCORES_SCHEMA
    )
    scored = _adjust_for_rare_words(scored, model.counts.rare)
    return scored.withColumn(
        "perplexity", F.exp(-F.try_divide("log_likelihood", "n_tokens"))
    )


def _adjust_for_rare_words(scored: DataFrame, gains: DataFrame) -> DataFrame:
    """Add each ``rare`` word's gain to its row's log-likelihood, shuffling hashes instead of text."""
    # Ids may be null or duplicated, so add a surrogate key and checkpoint to keep it stable.
    scored = checkpoint(scored.withColumn("row_no", F.monotonically_increasing_id()))
    rare_tokens = scored.select("row_no", F.explode("rare").alias("token"))
    gains_by_row = salted_lookup_join(rare_tokens, gains, "token", ["row_no"]).groupBy(
        "row_no"
    )
    adjusted_score = F.col("log_likelihood") + F.coalesce("gain", F.lit(0.0))
    return scored.join(
        gains_by_row.agg(F.sum("gain").alias("gain")), "row_no", "left"
    ).select("doc_id", "n_tokens", adjusted_score.alias("log_likelihood"))


def _init_weights(class_counts: np.ndarray, settings: WindowSettings) -> np.ndarray:
    """Initialise weights so the network predicts the class priors regardless of context."""
    weights = np.zeros(sum(prod(shape) for shape in settings.layer_shapes), np.float32)
    embeddings, hidden_weights, _, _, output_bias = settings.layers(weights)
    rng = np.random.default_rng(settings.seed)
    embeddings[:] = rng.normal(0, 0.1, embeddings.shape)
    hidden_weights[:] = rng.normal(
        0, hidden_weights.shape[1] ** -0.5, hidden_weights.shape
    )
    output_bias[:, 0] = np.log(
        np.maximum(class_counts / class_counts.sum(), _EMPTY_CLASS_EPSILON)
    )
    return weights


def _build_contexts(
    words: Words, embedding_ids: np.ndarray, settings: WindowSettings
) -> np.ndarray:
    """Return the embedding ids of each word's left and right context, excluding the word itself."""
    radius = settings.reach
    padding_id = settings.layer_shapes[0][0] - 1
    doc_numbers = np.repeat(np.arange(1, len(words.counts) + 1), words.counts)
    positions = np.arange(len(embedding_ids)) + radius * doc_numbers
    padded = np.full(
        len(embedding_ids) + radius * (len(words.counts) + 1), padding_id, np.int32
    )
    padded[positions] = embedding_ids
    return np.stack(
        [padded[positions + offset] for offset in range(-radius, radius + 1) if offset],
        axis=1,
    )


def _forward(layers: list[np.ndarray], contexts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return inputs (row per word), hidden activations and class probabilities (column per word)."""
    embeddings, hidden_weights, hidden_bias, output_weights, output_bias = layers
    inputs = embeddings.take(contexts, axis=0).reshape(len(contexts), -1)
    activations = np.tanh(hidden_weights @ inputs.T + hidden_bias)
    probabilities = output_weights @ activations
    probabilities += output_bias
    probabilities -= probabilities.max(axis=0)
    np.exp(probabilities, out=probabilities)
    probabilities /= probabilities.sum(axis=0)
    return inputs, activations, probabilities


def _gradient(
    layers: list[np.ndarray], contexts: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    """Compute the gradient of a batch's summed cross-entropy loss, flattened like the weights."""
    embeddings, hidden_weights, _, output_weights, _ = layers
    inputs, activations, logit_grad = _forward(layers, contexts)
    logit_grad[classes, np.arange(len(classes))] -= 1
    hidden_grad = (output_weights.T @ logit_grad) * (1 - activations * activations)
    embedding_dim = embeddings.shape[1]
    flat_indices = contexts.reshape(-1, 1) * embedding_dim + np.arange(embedding_dim)
    gradients = [
        np.bincount(
            flat_indices.ravel(),
            (hidden_grad.T @ hidden_weights).ravel(),
            embeddings.size,
        ),
        hidden_grad @ inputs,
        hidden_grad.sum(axis=1),
        logit_grad @ activations.T,
        logit_grad.sum(axis=1),
    ]
    return np.concatenate(gradients, axis=None, dtype=embeddings.dtype)


def _train_round(
    texts: DataFrame,
    vocab_bc: Broadcast,
    initial_weights: np.ndarray,
    round_idx: int,
    settings: WindowSettings,
) -> np.ndarray:
    """Run one RMSProp pass per partition and average the results, weighted by word count."""
    learning_rate = settings.learning_rate / (round_idx + 1)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = initial_weights.copy()
        mean_square = np.ones_like(initial_weights)
        n_words = 0
        layers = settings.layers(weights)
        rng = np.random.default_rng([settings.seed, round_idx])
        for block in blocks(batches):
            words = Words(encode_utf8(block["text"]))
            entries, _ = vocab_bc.value.look_up(settings.tokens(words))
            contexts = _build_contexts(words, entries["row"], settings)
            classes = entries["word_class"]
            order = rng.permutation(len(entries))
            for start in range(0, len(order), settings.batch_words):
                batch = order[start : start + settings.batch_words]
                gradient = _gradient(
                    layers, contexts.take(batch, axis=0), classes[batch]
                )
                # The 0.01 floor prevents very large updates to rarely seen embeddings.
                mean_square += 0.05 * (gradient * gradient + 0.01 - mean_square)
                weights -= learning_rate * gradient / np.sqrt(mean_square)
            n_words += len(entries)
        if n_words:
            yield to_weighted_slices(weights, n_words)

    return mean_vector(texts.mapInArrow(train_partition, SLICE_SCHEMA), initial_weights)
