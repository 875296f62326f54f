"""Tests for model accuracy on held-out data and for data leakage."""

from datetime import date, timedelta
from pathlib import Path

import pytest

from tests.support import OID, at, connect, make_df, row_multiset, run_at
from vaultloom import CLIENT
from vaultloom.learning import classifier, supervised, unify, unsupervised
from vaultloom.learning.comparisons import REVIEWS, build_client_profiles, compare_pairs
from vaultloom.queries import learned
from vaultloom.session import create_literal_df
from vaultloom.sources.table_folder import read_table, create_scratch_warehouse


def auc(scored_rows) -> float:
    """Compute ROC AUC from (score, label) rows as the fraction of correctly ranked positive-negative pairs."""
    positives, negatives = (
        [score for score, label in scored_rows if label == target] for target in (1, 0)
    )
    return sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    ) / (len(positives) * len(negatives))


def copy_tables_with_overrides(
    folder: str, target_dir: Path, **sql_overrides: str
) -> str:
    """Copy the model input tables, replacing each overridden table with the result of its SQL query."""
    conn = connect(folder)
    for table in (REVIEWS, CLIENT.satellite):
        conn.sql(sql_overrides.get(table.name, f"FROM {table.name}")).write_parquet(
            str(target_dir / f"{table.name}.parquet")
        )
    return str(target_dir)


def test_classification_metrics(spark):
    scored_rows = [
        (0.9, 1),
        (0.6, 0),
        (0.6, 1),
        (0.5, 1),
        (0.2, 1),
        (0.1, 0),
        (0.7, None),
    ]
    metrics = classifier.evaluate_scores(
        create_literal_df(spark, scored_rows, "score double, label int"),
        "score",
        "label",
    )
    assert metrics == (4, 2, auc(scored_rows), 0.75, 0.75)


def test_matcher_meets_auc_threshold_on_held_out_reviews_and_records_auc(spark, medium):
    warehouse = create_scratch_warehouse(spark, medium, REVIEWS, CLIENT.satellite)
    scored_df = supervised.score_reviews(warehouse, learned.TEST_FROM)
    held_out_df = scored_df.filter("split_name = 'test'").join(
        warehouse.read(REVIEWS), "review_id"
    )
    held_out_auc = auc(
        list(row_multiset(held_out_df, "match_score", "is_same").elements())
    )
    assert held_out_auc >= 0.93
    assert warehouse.read(classifier.MODEL_QUALITY).first()["auc"] == pytest.approx(
        held_out_auc, abs=0.001
    )


def test_matcher_ignores_key_order_and_test_labels(spark, medium, tmp_path):
    swapped_sql = """SELECT * REPLACE (right_rk AS left_rk, left_rk AS right_rk,
                 if(reviewed_at < '2024-08-01', is_same, 1 - is_same) AS is_same) FROM match_reviews"""
    swapped_folder = copy_tables_with_overrides(
        medium, tmp_path, match_reviews=swapped_sql
    )
    assert row_multiset(learned.match_model(spark, swapped_folder)) == row_multiset(
        learned.match_model(spark, medium)
    )


@pytest.mark.parametrize(
    "query",
    [learned.match_model, learned.match_model_unlabeled, learned.deletion_risk_model],
)
def test_every_row_gets_a_probability_despite_nulls_and_unknown_keys(
    spark, messy, query
):
    scores = [row[-1] for row in row_multiset(query(spark, messy))]
    assert scores
    assert all(0 <= score <= 1 for score in scores)


def test_unsupervised_matcher_is_accurate_without_labels(spark, medium, tmp_path):
    unlabeled_folder = copy_tables_with_overrides(
        medium,
        tmp_path,
        match_reviews="SELECT * REPLACE (NULL::INT AS is_same) FROM match_reviews",
    )
    warehouse = create_scratch_warehouse(
        spark, unlabeled_folder, REVIEWS, CLIENT.satellite
    )
    scored_rows = row_multiset(
        unsupervised.score_pairs_unsupervised(warehouse, warehouse.read(REVIEWS))
    )
    assert scored_rows == row_multiset(learned.match_model_unlabeled(spark, medium))

    scores = {(left, right): score for left, right, score in scored_rows}
    reviews = row_multiset(
        read_table(spark, medium, REVIEWS), "left_rk", "right_rk", "is_same"
    ).elements()
    assert (
        auc(
            [
                (scores[min(left, right), max(left, right)], label)
                for left, right, label in reviews
            ]
        )
        >= 0.9
    )
    weights = {
        row[:2]: row[-1]
        for row in row_multiset(warehouse.read(unsupervised.MATCH_WEIGHTS))
    }
    assert weights["birthday", "same"] > 0 > weights["birthday", "different"]


def test_learned_link_covers_all_keys_and_is_at_least_as_accurate_as_standard_link(
    spark, medium
):
    link_df = learned.learned_same_as_load(spark, medium)
    master_by_key = dict(row_multiset(link_df, "x_client_rk", "client_rk").keys())
    keys = (
        connect(medium)
        .sql("SELECT hub_key FROM client_hub UNION SELECT client_rk FROM client_sat")
        .fetchall()
    )
    assert link_df.count() == len(keys)
    assert master_by_key.keys() == {key for (key,) in keys}
    assert all(master_by_key[master] == master for master in master_by_key.values())

    held_out_df = read_table(spark, medium, REVIEWS).filter(
        supervised.split_name(learned.TEST_FROM) == "test"
    )
    metrics, baseline = (
        unify.evaluate_link(df, held_out_df)
        for df in (link_df, read_table(spark, medium, CLIENT.same_as))
    )
    assert metrics.precision >= max(0.93, baseline.precision)
    assert metrics.recall >= max(0.8, baseline.recall)


def test_learned_link_merges_any_number_of_duplicates_and_keeps_distinct_clients_separate(
    spark, medium
):
    def make_satellite_row(key, name, phone, city, birthday):
        return (
            "r",
            at(0),
            OID,
            key,
            at(0),
            "h",
            1,
            0,
            name,
            phone,
            city,
            birthday,
            2024 - birthday.year,
        )

    base_date = date(1950, 1, 1)
    # Synthetic clients. In the "twin" records' (name, phone) block, the smallest key belongs to a different client.
    new_rows = [
        make_satellite_row(f"few{n}", "Ida Quill", "+4711", f"Town {n % 3}", base_date)
        for n in range(11)
    ]
    new_rows += [
        make_satellite_row(f"many{n}", "Max Tor", "+4722", f"Town {n}", base_date)
        for n in range(500)
    ]
    new_rows += [
        make_satellite_row(
            f"guest{n}", "Walk In", "+4700", f"Town {n}", base_date + timedelta(400 * n)
        )
        for n in range(60)
    ]
    new_rows += [make_satellite_row("a", "Jo Lund", "+4733", "Bergen", base_date)]
    new_rows += [
        make_satellite_row(
            f"twin{n}", "Jo Lund", "+4733", f"Town {n}", date(1999, 3, 4 + n)
        )
        for n in range(2)
    ]
    warehouse = create_scratch_warehouse(
        spark, medium, REVIEWS, CLIENT.hub, CLIENT.satellite
    )
    with warehouse.transaction() as tx:
        tx.append(CLIENT.satellite, make_df(spark, CLIENT.satellite, new_rows))
    unify.load_learned_link(warehouse, run_at(3), learned.TEST_FROM)
    master_by_key = dict(
        row_multiset(
            warehouse.read(unify.LEARNED_LINK), "x_client_rk", "client_rk"
        ).keys()
    )
    for prefix, expected in {"few": 1, "many": 1, "guest": 60, "twin": 1}.items():
        assert (
            len(
                {
                    master
                    for key, master in master_by_key.items()
                    if key.startswith(prefix)
                }
            )
            == expected
        )

    profiles_df = build_client_profiles(warehouse.read(CLIENT.satellite))
    left_df, right_df = (
        unify.assign_blocks(profiles_df).toDF(key_col, "block")
        for key_col in ("left_rk", "right_rk")
    )
    pairs_df = (
        left_df.join(right_df, "block")
        .filter("left_rk < right_rk")
        .drop("block")
        .distinct()
    )
    scored_df = supervised.score_pairs(warehouse, compare_pairs(pairs_df, profiles_df))
    matches_df = scored_df.filter(f"match_score >= {unify.MIN_SCORE}")
    assert all(
        master_by_key[left] == master_by_key[right]
        for left, right in row_multiset(matches_df, "left_rk", "right_rk")
    )


def test_deletion_risk_is_predictive_without_future_data_leakage(
    spark, data_root, tmp_path
):
    folder = str(data_root / "sf0.1")
    scored_df = learned.deletion_risk_model(spark, folder)
    expected_labels = connect(folder).sql(
        """WITH past AS (FROM client_sat WHERE valid_from_dttm <= '2024-06-01'
                         QUALIFY valid_from_dttm = max(valid_from_dttm) OVER (PARTITION BY client_rk))
           SELECT DISTINCT client_rk, (client_rk IN (SELECT client_rk FROM client_sat
                                       WHERE delete_flg = 1 AND valid_from_dttm > '2024-06-01'))::INT
           FROM past WHERE delete_flg = 0"""
    )
    assert row_multiset(scored_df, "client_rk", "deleted_later") == row_multiset(
        expected_labels.to_arrow_table()
    )
    assert (
        auc(list(row_multiset(scored_df, "risk_score", "deleted_later").elements()))
        >= 0.66
    )

    pre_cutoff_sql = "SELECT * REPLACE (1 - actual_flg AS actual_flg) FROM client_sat WHERE valid_from_dttm <= '2024-06-01'"
    pre_cutoff_df = learned.deletion_risk_model(
        spark, copy_tables_with_overrides(folder, tmp_path, client_sat=pre_cutoff_sql)
    )
    assert row_multiset(pre_cutoff_df, "client_rk", "risk_score") == row_multiset(
        scored_df, "client_rk", "risk_score"
    )
