"""Tests for warehouse transactions and shared scratch storage."""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import make_df, row_multiset, overwrite_table
from vaultloom import Run, Table, Warehouse
from vaultloom.session import (
    run_in_parallel,
    materialize,
    new_scratch_path,
    temporary_scratch,
)
from vaultloom.sources.files import HadoopFileSystem
from vaultloom.sources.warehouse import ConcurrentWriteError, MissingTableError

UNPARTITIONED_TABLE = Table("plain", "n int")
OTHER_TABLE = Table("other", "n int")
TIME_PARTITIONED_TABLE = Table("by_time", "at timestamp_ntz, n int", partition_by="at")
STRING_PARTITIONED_TABLE = Table("by_text", "label string, n int", partition_by="label")
EARLY = datetime(2024, 3, 10, 2, 30, 0, 500000)
LATE = datetime(2024, 3, 11)


def numbers(rows):
    return sorted(n for (n,) in row_multiset(rows, "n").elements())


def test_missing_table_raises_and_new_table_is_empty(warehouse):
    with pytest.raises(MissingTableError):
        warehouse.read(UNPARTITIONED_TABLE)
    with warehouse.transaction() as tx:
        tx.create(UNPARTITIONED_TABLE)
    assert warehouse.read(UNPARTITIONED_TABLE).dtypes == [("n", "int")]
    assert numbers(warehouse.read(UNPARTITIONED_TABLE)) == []


def test_transaction_commits_writes_atomically(spark, warehouse):
    overwrite_table(warehouse, UNPARTITIONED_TABLE, [(1,)])
    with warehouse.transaction() as tx:
        tx.replace(
            UNPARTITIONED_TABLE,
            tx.read(UNPARTITIONED_TABLE).select((F.col("n") + 1).alias("n")),
        )
        tx.append(OTHER_TABLE, tx.read(UNPARTITIONED_TABLE))
        assert numbers(warehouse.read(UNPARTITIONED_TABLE)) == [1]
        assert not warehouse.view().has(OTHER_TABLE)
    reopened = Warehouse(spark, warehouse.location)
    assert (
        numbers(reopened.read(UNPARTITIONED_TABLE))
        == numbers(reopened.read(OTHER_TABLE))
        == [2]
    )
    assert numbers(reopened.view(1).read(UNPARTITIONED_TABLE)) == [1]


def test_failed_transaction_commits_nothing(spark, warehouse):
    overwrite_table(warehouse, UNPARTITIONED_TABLE, [(1,)])
    with pytest.raises(ZeroDivisionError), warehouse.transaction() as tx:
        tx.replace(UNPARTITIONED_TABLE, make_df(spark, UNPARTITIONED_TABLE, [(2,)]))
        tx.marks["done"] = True
        raise ZeroDivisionError
    assert numbers(warehouse.read(UNPARTITIONED_TABLE)) == [1]
    assert warehouse.view().marks == {}


def test_concurrent_writers_conflict_only_on_the_same_table(spark, warehouse):
    with warehouse.transaction() as tx:
        tx.append(UNPARTITIONED_TABLE, make_df(spark, UNPARTITIONED_TABLE, [(1,)]))
        overwrite_table(warehouse, OTHER_TABLE, [(2,)])
    with pytest.raises(ConcurrentWriteError), warehouse.transaction() as tx:
        tx.append(OTHER_TABLE, make_df(spark, OTHER_TABLE, [(3,)]))
        overwrite_table(warehouse, OTHER_TABLE, [(4,)])
    assert (
        numbers(warehouse.read(UNPARTITIONED_TABLE)),
        numbers(warehouse.read(OTHER_TABLE)),
    ) == ([1], [4])


def test_partition_read_prunes_other_partitions(warehouse):
    overwrite_table(warehouse, TIME_PARTITIONED_TABLE, [(EARLY, 1), (LATE, 2)])
    early_df = warehouse.read(TIME_PARTITIONED_TABLE, [EARLY])
    assert warehouse.view().partitions(TIME_PARTITIONED_TABLE) == [EARLY, LATE]
    assert row_multiset(early_df) == Counter([(EARLY, 1)])
    assert len(early_df.inputFiles()) == 1


def test_partition_overwrite_preserves_other_rows_in_attached_files(
    spark, warehouse, tmp_path
):
    path = str(tmp_path / "existing")
    make_df(
        spark, STRING_PARTITIONED_TABLE, [("a/b%", 1), ("c", 2), (None, 3), ("", 4)]
    ).write.parquet(path)
    with warehouse.transaction() as tx:
        tx.attach(STRING_PARTITIONED_TABLE, path)
    for expected in ([2, 3, 4, 5, 6], [2, 3, 4, 5, 6, 6]):
        with warehouse.transaction() as tx:
            tx.replace(
                STRING_PARTITIONED_TABLE,
                make_df(spark, STRING_PARTITIONED_TABLE, [("a/b%", 5), ("c", 6)]),
                ["a/b%"],
            )
        assert numbers(warehouse.read(STRING_PARTITIONED_TABLE)) == expected
    assert numbers(warehouse.read(STRING_PARTITIONED_TABLE, ["a/b%", ""])) == [4, 5]
    assert numbers(spark.read.parquet(path)) == [1, 2, 3, 4]


def test_obsolete_folders_returns_unreferenced_paths(spark, warehouse):
    overwrite_table(warehouse, UNPARTITIONED_TABLE, [(1,)])
    overwrite_table(warehouse, TIME_PARTITIONED_TABLE, [(EARLY, 1), (LATE, 2)])
    initial_view = warehouse.view()
    assert warehouse.obsolete_folders() == []
    overwrite_table(warehouse, UNPARTITIONED_TABLE, [(2,)])
    with warehouse.transaction() as tx:
        tx.replace(
            TIME_PARTITIONED_TABLE,
            make_df(spark, TIME_PARTITIONED_TABLE, [(EARLY, 3)]),
            [EARLY],
        )
    assert set(warehouse.obsolete_folders()) == {
        initial_view.parts(UNPARTITIONED_TABLE)[0].path,
        initial_view.parts(TIME_PARTITIONED_TABLE)[0].path,
    }


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "work")
    second_path = new_scratch_path(spark, "work")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first_path != second_path
    assert first_path.startswith(checkpoint_dir)


def test_temporary_scratch_cleans_up_only_its_own_files(spark):
    retained_df = materialize(spark.range(3), "kept")
    with pytest.raises(ZeroDivisionError), temporary_scratch(spark):
        temp_dfs = run_in_parallel(
            spark, *[lambda: materialize(spark.range(3), "interim")] * 2
        )
        paths = [path for df in temp_dfs for path in df.inputFiles()]
        raise ZeroDivisionError
    assert paths
    assert not any(HadoopFileSystem(spark, path).exists(path) for path in paths)
    assert retained_df.count() == 3


def test_run_in_parallel_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


def test_run_execution_date_is_normalized_to_utc():
    assert Run(
        "r", datetime.fromisoformat("2024-10-16 15:00:00+03:00")
    ).execution_date == datetime(2024, 10, 16, 12)
