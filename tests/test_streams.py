"""Tests that streaming output is independent of batching, arrival order and restarts."""

from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import (
    OID,
    assert_same,
    at,
    backfill_in_sql,
    client,
    connect,
    make_df,
    row_multiset,
    run_at,
    get_reference_sql,
    overwrite_table,
)
from vaultloom import CLIENT, Table, VaultLoader
from vaultloom.model import LOAD_RUNS
from vaultloom.plans.csv_run import quarantine_table
from vaultloom.queries.common_sql import VALID_TO_AS_STRING, KEY
from vaultloom.queries.streams import stream_hub_keys, stream_vault_load
from vaultloom.sources.csv_files import stream_lines
from vaultloom.sources.replay import replay_rows_in_batches
from vaultloom.sources.table_folder import read_table
from vaultloom.streaming import keyed_table, loads, metrics, records
from vaultloom.streaming.job import stream_table

JOBS = {
    "stream_current_state": (
        records.current_state,
        CLIENT.staging,
        records.current_state_table(),
    ),
    "stream_client_changes": (
        records.change_events,
        CLIENT.staging,
        records.change_events_table(),
    ),
    "stream_absent_clients": (
        records.absent_records,
        CLIENT.staging,
        records.read_absent,
    ),
    "stream_landing_monitor": (
        metrics.landing_monitor,
        CLIENT.staging,
        metrics.landing_metrics_table(),
    ),
    "stream_match_index": (
        metrics.match_index,
        CLIENT.satellite,
        metrics.match_index_table(),
    ),
}

COUNTS = keyed_table.KeyedTable(
    Table("counts", "key string, n bigint"),
    lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
)


def content(warehouse, table):
    if callable(table):
        return table(warehouse.view())
    return (
        table.read(warehouse.view())
        if isinstance(table, keyed_table.KeyedTable)
        else warehouse.read(table)
    )


def crash():
    raise OSError("lost before the checkpoint was written")


@pytest.mark.parametrize("name", JOBS)
def test_batch_replay_is_idempotent(spark, messy, warehouse, tmp_path, name):
    """Deliver complete snapshots out of order, failing each batch right after its tables are committed."""
    job_factory, source_table, output_table = JOBS[name]
    landing_path = str(tmp_path / "landing")
    time_col = "execution_date" if source_table == CLIENT.staging else "valid_from_dttm"
    for _ in replay_rows_in_batches(
        read_table(spark, messy, source_table),
        F.pmod(F.xxhash64(time_col), F.lit(3)),
        landing_path,
    ):
        job = job_factory(warehouse, stream_table(spark, landing_path, source_table))
        with pytest.raises(StreamingQueryException, match="lost before"):
            replace(job, afterwards=crash).drain()
        job.drain()
    assert_same(
        content(warehouse, output_table),
        connect(messy).sql(get_reference_sql(name)).to_arrow_table(),
    )


def test_appends_are_immediately_visible_for_any_batch_size(spark, warehouse):
    expected = Counter()
    for batch_size in (5000, 1, 2, 3, 4, 6000):
        batch_df = spark.range(batch_size).selectExpr(
            "md5(string(id)) AS key", "1L AS n"
        )
        with warehouse.transaction() as tx:
            COUNTS.append(tx, batch_df)
        expected.update(key for key, _ in row_multiset(batch_df))
        assert row_multiset(content(warehouse, COUNTS)) == Counter(expected.items())


def test_keyed_table_read_includes_legacy_updates_table(warehouse):
    overwrite_table(warehouse, COUNTS.table, [("a", 1)])
    overwrite_table(
        warehouse, replace(COUNTS.table, name="counts_updates"), [("a", 2), ("b", 1)]
    )
    assert row_multiset(content(warehouse, COUNTS)) == Counter([("a", 3), ("b", 1)])


@pytest.mark.parametrize(
    "name", ["stream_current_state", "stream_absent_clients", "stream_match_index"]
)
def test_keyed_stream_only_appends_to_one_table(
    spark, messy, warehouse, tmp_path, name
):
    job_factory, source_table, _ = JOBS[name]
    landing_path = str(tmp_path / "landing")
    previous_parts = []
    for _ in replay_rows_in_batches(
        read_table(spark, messy, source_table),
        F.xxhash64(*source_table.columns) >= 0,
        landing_path,
    ):
        job = job_factory(warehouse, stream_table(spark, landing_path, source_table))
        job.drain()
        parts = warehouse.view().parts(job.tables[0])
        assert parts[:-1] == previous_parts
        previous_parts = parts
    assert len(previous_parts) == 2 and len(warehouse.view().manifest.parts) == 1


def test_in_order_change_events_do_not_rewrite_earlier_partitions(
    spark, warehouse, tmp_path
):
    landing_path = str(tmp_path / "landing")
    events_table = records.change_events_table()
    first_parts = []
    for minute, city in ((0, "Oslo"), (3, "Oslo"), (6, "Rome")):
        make_df(
            spark, CLIENT.staging, [(at(minute), OID, *client(1, city=city))]
        ).write.mode("append").parquet(landing_path)
        records.change_events(
            warehouse, stream_table(spark, landing_path, CLIENT.staging)
        ).drain()
        first_parts.append(warehouse.view().parts(events_table)[0])
    assert len(set(first_parts)) == 1
    actual = row_multiset(warehouse.read(events_table), "execution_date", "change_kind")
    assert actual == Counter([(at(0), "first"), (at(6), "changed")])


@pytest.mark.parametrize("tables", ["small", "messy"])
def test_new_hub_keys_are_inserted_once_with_a_staged_timestamp(spark, request, tables):
    folder = request.getfixturevalue(tables)
    new_keys_sql = f"""SELECT oid, id, {KEY}, execution_date FROM client_ods
              WHERE id IS NOT NULL AND {KEY} NOT IN (SELECT hub_key FROM client_hub)"""
    candidate_rows = set(connect(folder).sql(new_keys_sql).fetchall())
    inserted_rows = list(row_multiset(stream_hub_keys(spark, folder)).elements())
    assert set(inserted_rows) <= candidate_rows
    assert sorted(row[:3] for row in inserted_rows) == sorted(
        {row[:3] for row in candidate_rows}
    )


def test_streaming_vault_load_matches_sequential_runs(spark, messy):
    expected = backfill_in_sql(messy).sql(
        f"SELECT * REPLACE ({VALID_TO_AS_STRING}) FROM loaded_pit"
    )
    assert_same(stream_vault_load(spark, messy), expected.to_arrow_table())


def test_incomplete_snapshot_is_not_loaded(spark, warehouse, tmp_path):
    loader = VaultLoader(warehouse)
    landing_path = str(tmp_path / "landing")
    overwrite_table(
        warehouse,
        LOAD_RUNS,
        [(run_at(minute).run_id, at(minute), "vault", at(minute)) for minute in (0, 3)],
    )

    def ingest_and_count(*minute_id_pairs):
        rows = [(at(minute), OID, *client(id_)) for minute, id_ in minute_id_pairs]
        make_df(spark, CLIENT.staging, rows).write.mode("append").parquet(landing_path)
        loads.build_vault_load_job(
            loader, stream_table(spark, landing_path, loads.landing_table())
        ).drain()
        return warehouse.read(CLIENT.satellite).count()

    assert ingest_and_count((0, 1)) == 0
    assert ingest_and_count((0, 2), (1, 7), (3, 1)) == 2
    assert ingest_and_count((3, 2), (0, 8)) == 2
    loads.announce_snapshot(spark, landing_path, at(3), rows=3)
    assert ingest_and_count() == 2
    assert loader.pending_runs() == [run_at(3)]
    assert ingest_and_count((3, 9)) == 3
    assert loader.pending_runs() == []
    assert row_multiset(
        warehouse.read(loads.rejected_rows_table()), "id", "reason"
    ) == Counter([(7, "no_run"), (8, "too_old")])


def test_csv_files_are_staged_incrementally(spark, warehouse, tmp_path):
    partition_dir = Path(tmp_path, "landing", "execution_date=2024-10-16 12%3A00%3A00")
    partition_dir.mkdir(parents=True)
    for file_name in ("b+.csv", "a.csv"):
        (partition_dir / file_name).write_text(
            f"{OID},1,Ann,+1,Oslo,1990-01-02,34\nnot a record\n"
        )
        loads.build_csv_ingest_job(
            warehouse, stream_lines(spark, str(partition_dir.parent))
        ).drain()
    expected = Counter(
        (at(0), OID, *client(1, phone="1"), file_name)
        for file_name in ("a.csv", "b+.csv")
    )
    assert row_multiset(warehouse.read(loads.streamed_csv_staging())) == expected
    assert row_multiset(
        warehouse.read(quarantine_table()), "file_name", "line_no"
    ) == Counter([("a.csv", 2), ("b+.csv", 2)])
