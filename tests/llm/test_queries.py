"""Test queries on the sample tables: exact results where there is one correct answer, held-out accuracy otherwise."""

import html
import re
from collections import Counter
from hashlib import sha256

import pytest

from tests.llm.test_repeated_bytes import brute_force_byte_dedup
from tests.support import assert_same, connect, row_multiset
from vaultloom.llm import queries, queries_sql


def connect_with_result(folder, result_df):
    """Return a DuckDB connection to the tables in ``folder``, with ``result_df`` registered as ``result``."""
    conn = connect(folder)
    conn.register("result", result_df.toArrow())
    return conn


@pytest.mark.parametrize("name", ["repeated_passages", "near_copy_groups"])
def test_query_matches_reference_sql(spark, small, name):
    expected = connect(small).sql(getattr(queries_sql, name.upper())).to_arrow_table()
    assert_same(getattr(queries, name)(spark, small), expected)


def test_repeated_bytes_matches_brute_force(spark, small):
    expected = brute_force_byte_dedup(
        connect(small).sql("SELECT doc_id, text FROM documents").fetchall(), 200
    )
    digests = Counter(
        (*counts, sha256(retained_bytes).hexdigest())
        for *counts, retained_bytes in expected
    )
    assert row_multiset(queries.repeated_bytes(spark, small)) == digests


def test_page_texts_match_article_blocks(spark, medium):
    expected = Counter()
    for page_id, page in (
        connect(medium).sql("SELECT page_id, html FROM pages").fetchall()
    ):
        article = re.sub(
            "</?b>", "", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        expected[page_id, "\n".join(filter(None, blocks))] += 1
    assert (
        row_multiset(queries.page_texts(spark, medium), "page_id", "text") == expected
    )


def test_flags_exactly_the_documents_containing_benchmark_items(spark, medium):
    conn = connect_with_result(medium, queries.benchmark_leaks(spark, medium))
    normalize_sql = r"regexp_replace(lower({}.text), '[^\pL\pN]+', '', 'g')"
    join_condition = f"contains({normalize_sql.format('documents')}, {normalize_sql.format('benchmark')})"
    expected = conn.sql(
        f"SELECT DISTINCT doc_id FROM documents JOIN benchmark ON {join_condition} ORDER BY 1"
    ).fetchall()
    assert (
        conn.sql("SELECT doc_id FROM result WHERE contaminated ORDER BY 1").fetchall()
        == expected
        != []
    )


def test_source_mix_approximates_cyclic_weight_targets(spark, medium):
    conn = connect_with_result(medium, queries.source_mix(spark, medium))
    source_totals = conn.sql(
        "SELECT max(target), sum(taken), sum(size) FROM result GROUP BY source ORDER BY source"
    )
    targets, sampled_sizes, sizes = zip(*source_totals.fetchall())
    weights = [position % 3 + 1 for position in range(len(source_totals))]
    assert targets == pytest.approx(
        [sum(sizes) * weight / sum(weights) for weight in weights]
    )
    assert sampled_sizes == pytest.approx(targets, rel=0.05)


def test_language_id_accuracy_on_held_out_rows(spark, medium):
    conn = connect_with_result(medium, queries.languages(spark, medium))
    held_out_sql = "FROM result JOIN documents USING (doc_id) WHERE held_out"
    [(row_count, accuracy)] = conn.sql(
        f"SELECT count(*), avg((lang = lang_pred)::INT) {held_out_sql}"
    ).fetchall()
    assert row_count > 200 and accuracy >= 0.99


def test_high_quality_documents_score_closer_to_target(spark, medium):
    conn = connect_with_result(medium, queries.target_likeness(spark, medium))
    good_sql, bad_sql = (
        f"(FROM result JOIN labels USING (doc_id) WHERE quality = {label})"
        for label in (1, 0)
    )
    assert (
        conn.sql(
            f"SELECT avg((good.score < bad.score)::INT) FROM {good_sql} good, {bad_sql} bad"
        ).fetchall()[0][0]
        > 0.6
    )


def test_toxicity_recall_and_false_positive_rate_on_held_out_rows(spark, data_root):
    conn = connect_with_result(
        data_root / "sf0.1", queries.toxicity(spark, data_root / "sf0.1")
    )
    held_out_sql = "FROM result JOIN labels USING (doc_id) WHERE held_out"
    (false_positive_rate,), (recall,) = conn.sql(
        f"SELECT avg(predicted) {held_out_sql} GROUP BY toxic ORDER BY toxic"
    ).fetchall()
    assert recall >= 0.8 and false_positive_rate <= 0.01
