import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import preserves_extra_columns, table
from vaultloom.llm.language_id import (
    identify_language,
    filter_by_language,
    train_language_model,
)

SCHEMA = "doc_id long, text string, lang string"
# Syllables for three synthetic languages; the first two share an alphabet.
SYLLABLES = {"aa": ["ka", "lo", "mi"], "bb": ["ko", "li", "ma"], "cc": ["жа", "ши"]}


def generate_text(lang: str, seed: int, n_words: int = 12) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


TRAINING_ROWS = [
    (seed, generate_text(lang, seed), lang)
    for lang in SYLLABLES
    for seed in range(30 if lang == "aa" else 10)
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        table(spark, [*TRAINING_ROWS, (None, None, "dd"), (1, "kalo", None)], SCHEMA)
    )


def test_classifies_unseen_documents_using_full_text(spark, model):
    rows = [
        (seed, generate_text(lang, seed, 5).upper() + "!", lang)
        for lang in SYLLABLES
        for seed in range(100, 120)
    ]
    rows += [
        (None, generate_text("aa", 1, 20_000) + generate_text("bb", 2, 40_000), "bb"),
        *rows[:1],
    ]
    rows += [(0, text, "und") for text in (None, "", "12 + 3 … \U0001f642")]
    result = identify_language(table(spark, rows, SCHEMA), model).collect()
    assert [row.lang_pred for row in result] == [lang for *_, lang in rows]
    assert all(
        row.score == 0 if row.lang == "und" else 0.9 < row.score <= 1 for row in result
    ) and preserves_extra_columns(result)


def test_scores_match_naive_bayes_over_unhashed_ngrams(spark, model):
    def extract_ngrams(text: str) -> list[str]:
        padded = f" {' '.join(re.findall(r'[^\W\d]+', text.lower()))} "
        return [
            padded[start : start + size]
            for size in (1, 2, 3, 4)
            for start in range(len(padded) - size + 1)
        ]

    texts = ["k", "m. L", "kali", "xyz"]
    class_scores = np.zeros((len(texts), len(SYLLABLES)))
    for lang_idx, lang in enumerate(SYLLABLES):
        training_texts = [text for _, text, label in TRAINING_ROWS if label == lang]
        counts = Counter(
            ngram for text in training_texts for ngram in extract_ngrams(text)
        )
        for text_idx, text in enumerate(texts):
            probs = [
                0.99 * counts[ngram] / counts.total() + 0.01 / 2**17
                for ngram in extract_ngrams(text)
            ]
            class_scores[text_idx, lang_idx] = (
                len(training_texts) * np.prod(probs) ** 0.25
            )
    result = identify_language(table(spark, list(enumerate(texts))), model).collect()
    assert [row.score for row in result] == pytest.approx(
        class_scores.max(axis=1) / class_scores.sum(axis=1), rel=1e-4
    )


def test_filter_keeps_only_allowed_languages(spark, model):
    rows = [
        (1, generate_text("aa", 1), None),
        (2, generate_text("cc", 1), "aa"),
        (3, "42", "aa"),
        (4, None, "aa"),
    ]
    docs = table(spark, rows, SCHEMA)
    assert [row.doc_id for row in filter_by_language(docs, model).collect()] == [1, 2]
    assert (
        filter_by_language(docs, model, languages=["aa"]).collect()
        == docs.filter("doc_id = 1").collect()
    )


def test_empty_model_predicts_undetermined_and_keeps_texts_with_letters(spark):
    empty_df = table(spark, [], SCHEMA)
    docs = table(spark, [(1, "abc"), (2, "1")])
    model = train_language_model(empty_df)
    assert identify_language(empty_df, model).collect() == []
    assert [
        (row.lang_pred, row.score) for row in identify_language(docs, model).collect()
    ] == [("und", 0)] * 2
    assert [row.doc_id for row in filter_by_language(docs, model).collect()] == [1]
