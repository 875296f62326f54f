import math
from collections import Counter
from itertools import pairwise

import pytest

from tests.llm.corpus import Rows, edge_case_rows, random_words, table, split_words
from vaultloom.llm.cross_entropy import cross_entropy_difference

PRIOR = 20.0


def brute_force_losses(rows: Rows, target_ids: set[int]) -> list[tuple]:
    """Compute each row's ID, token count, and leave-one-out target and background losses by brute force."""
    tokenized = [split_words(text) for _, text in rows]
    vocab = {
        word
        for word, count in Counter(
            word for words in tokenized for word in words
        ).items()
        if count > 1
    }
    doc_bigrams = [
        list(
            pairwise(
                ["</s>", *[word if word in vocab else "?" for word in words], "</s>"]
            )
        )
        for words in tokenized
    ]
    result = []
    for held_out_idx, (doc_id, _) in enumerate(rows):
        background_indices = [i for i in range(len(rows)) if i != held_out_idx]
        target_indices = [i for i in background_indices if rows[i][0] in target_ids]
        corpora = [
            [bigram for i in indices for bigram in doc_bigrams[i]]
            for indices in (target_indices, background_indices)
        ]
        target_size, losses = len(corpora[0]), []
        for corpus in corpora:
            bigram_counts, unigram_counts, scale = (
                Counter(corpus),
                Counter(token for _, token in corpus),
                target_size / len(corpus),
            )
            backoff = {
                token: (scale * unigram_counts[token] + 1)
                / (target_size + len(vocab) + 2)
                for _, token in doc_bigrams[held_out_idx]
            }
            probs = [
                (scale * bigram_counts[a, b] + PRIOR * backoff[b])
                / (scale * unigram_counts[a] + PRIOR)
                for a, b in doc_bigrams[held_out_idx]
            ]
            losses.append(-sum(map(math.log2, probs)) / len(probs))
        result.append((doc_id, len(doc_bigrams[held_out_idx]), *losses))
    return result


def make_ids_df(spark, doc_ids):
    return table(spark, [(doc_id,) for doc_id in doc_ids], "doc_id long")


def test_losses_match_leave_one_out_models(spark):
    rows = [
        (i, " ".join(random_words(i, 40, 12))) for i in range(12)
    ] + edge_case_rows()
    target_ids = {0, 1, 2, 3, 9001, 9007, 9009}
    target_df = make_ids_df(spark, [*target_ids, 0, None, 77])
    result = cross_entropy_difference(
        table(spark, rows), target_df, prior_strength=PRIOR, block_tokens=3000
    ).collect()

    def round_losses(entries):
        return Counter(
            (doc_id, n_tokens, round(target, 7), round(background, 7))
            for doc_id, n_tokens, target, background in entries
        )

    actual = [
        (row.doc_id, row.n_tokens, row.target_loss, row.background_loss)
        for row in result
    ]
    assert round_losses(actual) == round_losses(brute_force_losses(rows, target_ids))
    assert all(row.score == row.target_loss - row.background_loss for row in result)
    assert all(row.in_target == (row.doc_id in target_ids) for row in result)


def test_losses_are_exact_for_large_vocabulary(spark):
    vocab = [f"w{i}" for i in range(70_000)]
    texts = [
        vocab[:40_000],
        [*vocab[40_000:], "once"],
        vocab[:20_000],
        [*vocab[:19_999:-1], "only"],
    ]
    rows = list(enumerate(map(" ".join, texts)))
    result_df = cross_entropy_difference(
        table(spark, rows),
        make_ids_df(spark, [0, 1]),
        prior_strength=PRIOR,
        block_tokens=30_000,
    )
    actual = (
        result_df.orderBy("doc_id")
        .select("doc_id", "n_tokens", "target_loss", "background_loss")
        .collect()
    )
    assert list(map(tuple, actual)) == [
        pytest.approx(row, abs=1e-9) for row in brute_force_losses(rows, {0, 1})
    ]


def test_unlabelled_texts_with_target_word_order_score_lowest(spark):
    cycle = random_words(1, 30)
    rows = [
        (i, " ".join((cycle * 3)[i % 7 :][:: 1 if i % 2 else -1])) for i in range(60)
    ]
    result = cross_entropy_difference(
        table(spark, rows), make_ids_df(spark, range(1, 20, 2))
    ).collect()
    assert (
        max(row.score for row in result if row.doc_id % 2)
        < 0
        < min(row.score for row in result if not row.doc_id % 2)
    )


@pytest.mark.parametrize("rows", [[], [(1, "alone")], [(1, "a a b"), (2, None)]])
def test_empty_target_returns_zero_scores(spark, rows):
    result = cross_entropy_difference(
        table(spark, rows), make_ids_df(spark, [])
    ).collect()
    assert [row.score for row in result] == [0] * len(rows)
