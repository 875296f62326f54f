"""Tests for edit-distance and Jaccard matching against brute-force comparison in plain Python."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from tests.support import connect, row_multiset
from vaultloom.matching import buckets, similar
from vaultloom.matching.near_names import find_similar_names
from vaultloom.queries.identities import approx_similar_identities
from vaultloom.session import create_literal_df


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_char != right_char),
                )
            )
    return row[-1]


def add_typos(text: str, rng: random.Random, alphabet: str) -> str:
    for _ in range(rng.randrange(4)):
        position = rng.randrange(len(text) + 1)
        text = (
            text[:position]
            + rng.choice(["", *alphabet])
            + text[position + rng.randrange(2) :]
        )
    return text


def test_similar_names_are_exactly_those_within_two_edits(spark):
    rng, alphabet = random.Random(5), "abя🏠"
    names_by_phone = {}
    for phone, (length, count) in enumerate(
        [(0, 8), (2, 60), (9, 200), (60, 20), *[(n, 2) for n in range(30)] * 4]
    ):
        original = "".join(rng.choices(alphabet, k=length))
        names_by_phone[str(phone)] = sorted(
            {add_typos(original, rng, alphabet) for _ in range(count)}
        )
    expected = Counter(
        (phone, left, right, distance)
        for phone, names in names_by_phone.items()
        for left, right in combinations(names, 2)
        if (distance := edit_distance(left, right)) <= 2
    )
    rows = [
        (phone, name, 1) for phone, names in names_by_phone.items() for name in names
    ]
    actual_df = find_similar_names(
        create_literal_df(spark, rows, "phone string, name string, keys bigint")
    )
    assert (
        row_multiset(
            actual_df, "phone_digits", "left_name", "right_name", "edit_distance"
        )
        == expected
    )


def all_similar_pairs(texts: set[str]) -> set[tuple]:
    trigrams = {
        text: {text[i : i + 3] for i in range(len(text) - 2)}
        for text in texts
        if len(text) >= 3
    }
    scored_pairs = (
        (
            left,
            right,
            len(trigrams[left] & trigrams[right])
            / len(trigrams[left] | trigrams[right]),
        )
        for left, right in combinations(sorted(trigrams), 2)
    )
    return {
        (left, right, round(similarity, 9))
        for left, right, similarity in scored_pairs
        if similarity >= 0.7
    }


def assert_high_recall(actual: Counter, expected: set) -> None:
    assert max(actual.values()) == 1
    assert set(actual) <= expected
    assert len(expected) - len(actual) <= max(1, 0.02 * len(expected))


@pytest.mark.parametrize("tables", ["medium", "messy"])
def test_similar_identities_have_high_recall_and_no_false_positives(
    spark, request, tables
):
    folder = request.getfixturevalue(tables)
    active_clients_sql = "SELECT client_name_desc, client_phone_desc FROM client_sat WHERE actual_flg = 1 AND delete_flg = 0"
    texts = {
        f"{name.lower()} {''.join(filter('0123456789'.__contains__, phone))}"
        for name, phone in connect(folder).sql(active_clients_sql).fetchall()
        if name is not None and phone is not None
    }
    assert_high_recall(
        row_multiset(approx_similar_identities(spark, folder)), all_similar_pairs(texts)
    )


def test_oversized_buckets_lose_no_pairs(spark, monkeypatch):
    rng = random.Random(6)
    alphabet = "0123456789я🏠\n"
    suffixes = ["".join(rng.choices(alphabet, k=9)) for _ in range(150)]
    texts = {
        f"unregistered walk-in client {add_typos(suffix, rng, alphabet)}"
        for suffix in suffixes * 4
    }
    texts |= {"", "ab", "abc"}
    texts_df = create_literal_df(spark, [(text,) for text in texts], "text string")
    baseline_pairs = row_multiset(similar.find_similar_texts(texts_df, 0.7))
    monkeypatch.setattr(similar, "CROWD", 8)
    assert row_multiset(similar.find_similar_texts(texts_df, 0.7)) == baseline_pairs
    assert_high_recall(baseline_pairs, all_similar_pairs(texts))


def test_one_name_with_many_phones_gives_few_candidates_per_text(spark):
    rng = random.Random(7)
    texts = [
        (text_id, f"unregistered client {rng.randrange(10**12):012d}")
        for text_id in range(8000)
    ]
    assert similar.generate_candidate_pairs(
        create_literal_df(spark, texts, "id long, text string"), 0.7
    ).count() < 8 * len(texts)


def test_long_texts_with_shared_vocabulary_are_candidates_only_if_similar(spark):
    rng = random.Random(8)
    texts = ["".join(rng.choices("abcdefgh", k=500)) for _ in range(40)]
    texts_df = create_literal_df(
        spark, enumerate([*texts, texts[0][:450]]), "id long, text string"
    )
    assert row_multiset(similar.generate_candidate_pairs(texts_df, 0.7)).keys() == {
        (0, 40)
    }


def test_finds_all_similar_pairs_regardless_of_text_length(spark, monkeypatch):
    monkeypatch.setattr(similar, "SHARD_TRIGRAMS", 10_000)
    full_text = "".join(random.Random(9).choices("abcdefghijklmnoя🏠", k=100))
    texts = {full_text[:length] for length in range(100)} | {"aaa", "aaaa"}
    actual_df = similar.find_similar_texts(
        create_literal_df(spark, zip(texts), "text string"), 0.7
    )
    assert row_multiset(actual_df) == Counter(all_similar_pairs(texts))


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.7, 0.9, 1.0])
@pytest.mark.parametrize("member_cost", [0, 1, buckets.MEMBER_COST])
def test_splitting_buckets_loses_no_pairs(monkeypatch, threshold, member_cost):
    monkeypatch.setattr(buckets, "MEMBER_COST", member_cost)
    rng = random.Random(10)
    trigram_sets = [set(rng.sample(range(18), rng.randint(1, 12))) for _ in range(400)]
    members = [
        {"id": text_id, "trigrams": sorted(codes), "words": 4, "skipped": skipped}
        for text_id, codes in enumerate(trigram_sets)
        for skipped in range(int(len(codes) * (1 - threshold) + 1e-9) + 1)
    ]
    actual = pa.Table.from_batches(
        buckets.generate_candidate_batches(
            pa.Table.from_pylist(members), threshold, crowd=2
        )
    )
    pairs = combinations(enumerate(trigram_sets), 2)
    assert row_multiset(actual).keys() == {
        (i, j) for (i, a), (j, b) in pairs if len(a & b) / len(a | b) >= threshold
    }
