"""Tests for the window language model: gradients, probabilities and training."""

import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from studyloom.llm import language_model
from studyloom.llm.corpus import read_table
from studyloom.llm.language_model import (
    WindowSettings,
    score_documents,
    train_window_model,
)
from studyloom.llm.queries import pseudo_likelihoods
from studyloom.llm.vocabulary import count_corpus_words
from studyloom.llm.words import Words
from tests.llm.corpora import (
    collect_by_id,
    documents,
    make_edge_case_records,
    split_words,
)

SMALL_WINDOW_SETTINGS = WindowSettings(
    unseen_tokens=256, embedded_tokens=64, batch_words=64
)


def generate_word_pair_text(seed):
    """Generate independent word pairs in which each word determines only its counterpart."""
    return " ".join(
        f"open{n} close{n}" for n in random.Random(seed).choices(range(10), k=40)
    )


def generate_long_tail_texts(count):
    """Generate texts with three frequent words plus rare words that occur in one or two texts."""
    return [
        f"the name{n} of the name{n + 1} and of only{n} and the" for n in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train_window_model(
        documents(
            spark, [(n, generate_word_pair_text(n)) for n in range(900)]
        ).repartition(3),
        SMALL_WINDOW_SETTINGS,
    )


def test_predicts_held_out_words_from_bidirectional_context(spark, model):
    shuffled = " ".join(
        random.Random(0).sample(generate_word_pair_text(1001).split(), 80)
    )
    scored = collect_by_id(
        score_documents(
            documents(spark, [(1, generate_word_pair_text(1001)), (2, shuffled)]), model
        )
    )
    # Unigram counts give a perplexity of 20, and one-sided context cannot get below sqrt(10).
    assert scored[1].perplexity < 1.5
    assert scored[2].perplexity > 20


def test_score_is_sum_of_masked_word_log_probabilities(spark, model):
    texts = ["open1 close1 unseen open2 close3", "open4", "close4 open5"]
    embeddings, hidden, hidden_bias, output, output_bias = SMALL_WINDOW_SETTINGS.layers(
        model.weights
    )
    scored = collect_by_id(
        score_documents(documents(spark, enumerate(texts)).coalesce(1), model)
    )
    for doc_id, text in enumerate(texts):
        tokens, _ = model.counts.vocabulary.look_up(
            SMALL_WINDOW_SETTINGS.tokens(Words([text.encode()]))
        )
        padded = [-1, -1, *tokens["row"], -1, -1]
        expected = 0
        for i, token in enumerate(tokens):
            window = embeddings[padded[i : i + 2] + padded[i + 3 : i + 5]].reshape(
                -1, 1
            )
            exp_logits = np.exp(
                output @ np.tanh(hidden @ window + hidden_bias) + output_bias
            ).ravel()
            expected += (
                np.log(exp_logits[token["word_class"]] / exp_logits.sum())
                + token["log_share"]
            )
        assert scored[doc_id].log_likelihood == pytest.approx(expected, rel=1e-4)


@pytest.mark.parametrize("frequent_tokens", [20, 1 << 20])
def test_token_probabilities_sum_to_one_per_class(spark, frequent_tokens):
    settings = replace(SMALL_WINDOW_SETTINGS, frequent_tokens=frequent_tokens)
    texts = generate_long_tail_texts(100)
    counts = count_corpus_words(
        documents(spark, enumerate(texts)).coalesce(2), settings
    )
    rare_log_gains = dict(counts.rare.collect())
    seen = np.unique(settings.tokens(Words([" ".join(texts).encode()])))
    tokens = np.append(seen, np.arange(settings.shapes * settings.unseen_tokens))
    entries, _ = counts.vocabulary.look_up(tokens)
    probabilities = np.exp(
        entries["log_share"] + [rare_log_gains.get(token, 0) for token in tokens]
    )
    totals = np.bincount(entries["word_class"], probabilities)
    assert totals == pytest.approx(1, rel=1e-4)


@pytest.mark.parametrize("size", [30, 300])
def test_rare_token_table_grows_with_corpus_while_broadcast_stays_fixed(spark, size):
    texts = generate_long_tail_texts(size)
    docs = documents(spark, enumerate(texts)).coalesce(2)
    counts = count_corpus_words(
        docs, replace(SMALL_WINDOW_SETTINGS, frequent_tokens=20)
    )
    n_repeated = sum(count > 1 for count in Counter(" ".join(texts).split()).values())
    assert len(counts.vocabulary.frequent) == 3
    assert counts.rare.count() == n_repeated - 3 == size - 1


def test_broadcast_lookup_and_table_join_give_same_scores(spark, set_conf):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    edge_cases = [
        (None, "name3 name3 name4"),
        (None, "name5"),
        (7, "name8 the"),
        (8, None),
    ]
    docs = documents(
        spark, [*enumerate(generate_long_tail_texts(60)), *edge_cases]
    ).coalesce(1)

    def train_and_score(frequent_tokens):
        settings = replace(
            SMALL_WINDOW_SETTINGS,
            frequent_tokens=frequent_tokens,
            embedded_tokens=3,
            predicted_tokens=3,
        )
        scored = score_documents(
            docs, train_window_model(docs, replace(settings, averagings=1))
        )
        return {
            (row.doc_id, row.n_tokens): row.log_likelihood for row in scored.collect()
        }

    join_scores = train_and_score(20)
    assert len(join_scores) == 64
    assert join_scores == pytest.approx(train_and_score(1 << 20), rel=1e-5)


def test_gradient_matches_finite_difference(model):
    rng = np.random.default_rng(0)
    weights, direction = rng.normal(0, 0.3, (2, len(model.weights)))
    contexts = rng.integers(0, 100, (50, 4))
    classes = rng.integers(0, 96, 50)

    def compute_loss(step):
        *_, probabilities = language_model._forward(
            SMALL_WINDOW_SETTINGS.layers(weights + step * direction), contexts
        )
        return -np.log(probabilities[classes, np.arange(50)]).sum()

    derivative = (
        language_model._gradient(
            SMALL_WINDOW_SETTINGS.layers(weights), contexts, classes
        )
        @ direction
    )
    assert derivative == pytest.approx(
        (compute_loss(1e-6) - compute_loss(-1e-6)) / 2e-6, rel=1e-5
    )


def test_every_sample_document_gets_a_finite_score(spark, sample_source):
    scored = collect_by_id(pseudo_likelihoods(spark, sample_source))
    assert (
        len(scored) == spark.read.parquet(f"{sample_source}/documents.parquet").count()
    )
    assert all(1 < row.perplexity < np.inf for row in scored.values() if row.n_tokens)


def test_gibberish_in_training_corpus_has_higher_perplexity_than_prose(
    spark, sample_source
):
    rng = random.Random(5)
    noise = [
        (-n, "".join(rng.choices("abcdefghijklmnop   ", k=900))) for n in range(1, 6)
    ]
    sample = read_table(spark, sample_source, "documents").filter("n_chars > 500")
    docs = sample.unionByName(documents(spark, noise))
    scored = collect_by_id(score_documents(docs, train_window_model(docs)))
    labels = read_table(spark, sample_source, "labels").filter("quality = 1").collect()
    prose_perplexities = [
        scored[row.doc_id].perplexity for row in labels if row.doc_id in scored
    ]
    assert min(scored[doc_id].perplexity for doc_id, _ in noise) > max(
        prose_perplexities
    )


def test_handles_edge_cases(odd_docs):
    scored = score_documents(
        odd_docs, train_window_model(odd_docs, SMALL_WINDOW_SETTINGS)
    ).collect()
    assert sorted(row.n_tokens for row in scored) == sorted(
        len(split_words(row[1])) for row in make_edge_case_records()
    )
    assert {row[2:] for row in scored if row.doc_id in (1, 2, 3)} == {(0.0, None)}


def test_empty_corpus_gives_uniform_token_distribution(spark, no_docs):
    model = train_window_model(no_docs, SMALL_WINDOW_SETTINGS)
    assert score_documents(no_docs, model).count() == 0
    scored = score_documents(documents(spark, [(1, "any words")]), model).first()
    assert scored.perplexity == pytest.approx(
        SMALL_WINDOW_SETTINGS.shapes * SMALL_WINDOW_SETTINGS.unseen_tokens, rel=1e-3
    )
