"""Link loads avoid shuffling hex-encoded keys and store them compactly."""

from collections import Counter

from tests.support import row_multiset, run_at, settings, work_done
from vaultloom import RelationshipLoader
from vaultloom.plans import relationships
from vaultloom.session import create_literal_df

LARGE_ROW_COUNT = 10_000


def test_incremental_load_shuffles_and_writes_fewer_bytes_than_hex_key_size(
    spark, warehouse
):
    loader = RelationshipLoader(
        warehouse, "visit", {"guest": "who", "room": "place"}, source_key=9
    )
    visits_df = spark.range(LARGE_ROW_COUNT, numPartitions=1).selectExpr(
        "id % 100 AS who", "id div 100 AS place"
    )
    loader.run(visits_df.filter("who < 10"), run_at(0))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), work_done(
        spark
    ) as metrics:
        loader.run(visits_df, run_at(3))
    assert row_multiset(warehouse.read(loader.link), "dataflow_id") == {
        ("run-0",): 1000,
        ("run-3",): 9000,
    }
    assert metrics["shuffled_bytes"] < 50 * LARGE_ROW_COUNT
    assert metrics["written_bytes"] < 28 * LARGE_ROW_COUNT


def test_rows_with_null_keys_are_quarantined_including_duplicates(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(relationships, "COPIES_AT_ONCE", 3)
    loader = RelationshipLoader(
        warehouse, "visit", {"guest": "who", "room": "place"}, source_key=9
    )
    null_key_rows = Counter({(1, None): 7, (None, None): 3, (None, 2): 1})
    loader.run(
        create_literal_df(
            spark, [(1, 2), *null_key_rows.elements()], "who long, place long"
        ),
        run_at(0),
    )
    assert (
        row_multiset(warehouse.read(loader.set_aside), "who", "place") == null_key_rows
    )
