import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import preserves_extra_columns, random_words, table
from vaultloom.llm import convnet
from vaultloom.llm.toxicity import flag_toxic, score_toxicity, train_toxicity_model

LABELS_SCHEMA = "doc_id long, toxic int"
MODEL_CONFIG = convnet.ConvNetConfig(table_bits=14, steps=150)
# Synthetic insults for these tests.
INSULTS = ["grumblewort", "snarkfish", "blorp"]


def generate_document(seed: int) -> str:
    rng = random.Random(seed)
    words = random_words(seed, 80, 300)
    for _ in range(2 if seed % 4 == 0 else 0):
        words.insert(rng.randrange(80), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    docs_df = table(
        spark,
        [
            *[(seed, generate_document(seed)) for seed in [0, *range(400)]],
            (None, "x"),
            (500, None),
            (501, ""),
        ],
    )
    labels = [
        *[(seed, int(seed % 4 == 0)) for seed in range(400)],
        (0, 0),
        (1, None),
        (None, 1),
        (500, 1),
        (501, 0),
    ]
    return train_toxicity_model(
        docs_df,
        table(spark, labels, LABELS_SCHEMA),
        max_rows_per_label=200,
        shape=MODEL_CONFIG,
    )


def test_gradients_equal_finite_differences():
    texts = convnet.hash_words(pa.array(["a b c d", "e", "", "c a f"]))
    labels = np.array([1, 0, 0, 1])
    rng = np.random.default_rng(0)
    net = convnet.ConvNet(
        *[rng.standard_normal(shape) / 2 for shape in ((16, 2), (3, 4), 3, 3, 1, 1)]
    )
    row_indices, row_gradients, dense_gradients = convnet.compute_gradients(
        net, texts, labels
    )
    embedding_gradient = np.zeros_like(net.table)
    np.add.at(embedding_gradient, row_indices, row_gradients)

    def compute_loss() -> float:
        logits = np.array([net.logit(text) for text in texts])
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for parameter, gradient in zip(
        net, (embedding_gradient, *dense_gradients), strict=True
    ):
        for index in np.ndindex(parameter.shape):
            base_loss = compute_loss()
            parameter[index] += 1e-6
            assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-4
            )
            parameter[index] -= 1e-6


def test_wider_filters_learn_toxic_phrase_of_benign_words():
    texts = [
        " ".join(
            [
                *random_words(n, 2, 9),
                "dim bulb" if n % 2 else "bulb dim",
                *random_words(-n, 2, 9),
            ]
        )
        for n in range(300)
    ]
    hashed = convnet.hash_words(pa.array(texts))
    labels = np.arange(300) % 2
    net = convnet.train(hashed[:200], labels[:200], MODEL_CONFIG)
    assert [net.logit(text) > 0 for text in hashed[200:]] == list(labels[200:] == 1)


def test_multiple_ambiguous_words_score_higher_than_one():
    # Synthetic vocabulary: non-toxic texts contain one of these words and toxic texts contain five.
    ambiguous_words = [f"{letter}quib" for letter in "abcdefghijklmnopqrstuvwxyz"]

    def generate_text(seed: int) -> str:
        rng = random.Random(seed)
        words = random_words(seed, 40, 300)
        for i, word in enumerate(rng.sample(ambiguous_words, 5 if seed % 2 else 1)):
            words.insert(8 * i + rng.randrange(4), word)
        return " ".join(words)

    hashed = convnet.hash_words(pa.array(map(generate_text, range(1000))))
    labels = np.arange(1000) % 2
    net = convnet.train(hashed[:800], labels[:800], MODEL_CONFIG)
    assert (
        np.mean([net.logit(text) > 0 for text in hashed[800:]] == labels[800:]) >= 0.95
    )


def test_scores_unseen_texts_without_truncation(spark, model):
    long_text = " ".join(random_words(1, 50_000, 300))
    rows = [(seed, generate_document(seed)) for seed in range(1000, 1100)] + [
        (4, long_text + " BLORP, blorp!"),
        (5, long_text),
    ]
    actual = score_toxicity(
        table(spark, [*rows, (1, None), (1, None), (None, "")]), model
    ).collect()
    assert [row.score >= 0.5 for row in actual[:-3]] == [
        doc_id % 4 == 0 for doc_id, _ in rows
    ]
    assert 0 <= actual[-1].score == actual[-2].score == actual[
        -3
    ].score < 0.5 and preserves_extra_columns(actual)
    assert model.sample.filter("toxic = 0").count() == 200


def test_each_language_with_enough_labels_gets_its_own_threshold(spark, model):
    scores = {"shy": (0.05, 0.2), None: (0.7, 0.9), "rare": (0.1, 0.95)}
    counts = {"shy": 80, None: 20, "rare": 4}
    rows = [
        (lang, scores[lang][n % 2], n % 2)
        for lang, count in counts.items()
        for n in range(count)
    ]
    rows_with_ids = [(1000 + i, *row) for i, row in enumerate(rows)]
    scored_df = table(
        spark, rows_with_ids, "doc_id long, lang string, score double, toxic int"
    )
    actual = flag_toxic(scored_df, scored_df, model).collect()
    assert {row.lang: row.threshold for row in actual} == {
        "shy": 0.2,
        None: 0.701,
        "rare": 0.2,
    }
    assert all(row.flagged == row.toxic for row in actual) and preserves_extra_columns(
        actual
    )


def test_without_labels_every_text_scores_the_same(spark):
    labels_df = table(spark, [], LABELS_SCHEMA)
    model = train_toxicity_model(table(spark, []), labels_df, shape=MODEL_CONFIG)
    docs_df = table(
        spark, [(1, "a", "x"), (2, None, None)], "doc_id long, text string, lang string"
    )
    first, second = flag_toxic(
        score_toxicity(docs_df, model), labels_df, model
    ).collect()
    assert first.score == second.score < first.threshold == 0.5
    assert score_toxicity(table(spark, []), model).collect() == []
