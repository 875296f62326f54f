from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import preserves_extra_columns, table
from tests.llm.test_language_id import generate_text
from vaultloom.llm.frames import materialize

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = generate_text("aa", 500, 30)
PASSAGE = generate_text("aa", 501, 60)
CLEAN_ROWS = [
    (i, generate_text(lang, i, 200), lang)
    for i, lang in enumerate(["aa", "bb", "cc"] * 10)
]
DIRTY_ROWS = [
    (100, "12 34 56", "aa"),
    (101, None, None),
    (102, CLEAN_ROWS[0][1], "aa"),
    (103, CLEAN_ROWS[1][1].upper() + " koli", None),
    (104, f"{generate_text('aa', 104, 100)} {PASSAGE}", "aa"),
    (105, f"{PASSAGE}\n{generate_text('aa', 105, 100)}", "aa"),
    (106, PASSAGE, "aa"),
    (107, f"{generate_text('aa', 107, 100)} {ITEM}", "aa"),
    (None, generate_text("bb", 108, 30_000), None),
    CLEAN_ROWS[2],
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Create a directory containing a benchmark table and an empty documents table."""
    path = tmp_path_factory.mktemp("corpus")
    table(spark, [(1, ITEM)], "item_id long, text string").write.parquet(
        f"{path}/benchmark.parquet"
    )
    table(spark, [], SCHEMA).write.parquet(f"{path}/documents.parquet")
    return str(path)


def test_each_stage_removes_only_expected_content(spark, folder):
    rows = [
        (*row, ["web", "books", None][i % 3], row[1] and len(row[1]))
        for i, row in enumerate(CLEAN_ROWS + DIRTY_ROWS)
    ]
    docs = input_df = table(spark, rows, SCHEMA)
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    expected_ids = Counter(row[0] for row in rows)
    for (name, stage), dropped_ids in zip(
        filter_stages, ([100, 101], [102, 103, 2], [106], [107]), strict=True
    ):
        docs, expected_ids = materialize(
            stage(spark, docs, folder), name
        ), expected_ids - Counter(dropped_ids)
        assert docs.dtypes == input_df.dtypes
        assert Counter(row.doc_id for row in docs.collect()) == expected_ids

    expected_texts = {row[0]: row[1] for row in rows} | {
        105: generate_text("aa", 105, 100)
    }
    assert all(
        (row.text, row.n_chars) == (expected_texts[row.doc_id], len(row.text))
        for row in docs.collect()
    )
    mixed_rows = mix_stage(spark, docs.filter("doc_id IS NOT NULL"), folder).collect()
    word_counts = Counter()
    for row in mixed_rows:
        word_counts[row.source] += len(row.text.split())
    assert [word_counts[source] for source in ("books", "web", None)] == pytest.approx(
        [1043, 2087, 3130], abs=100
    )
    assert preserves_extra_columns(mixed_rows)


def test_empty_input_returns_no_rows(spark, folder):
    assert corpus_pipeline.run(spark, folder).collect() == []
