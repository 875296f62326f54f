"""Test that the health report sizes shuffle partitions by vault size, regardless of the session config."""

from tests.support import assert_same, connect, settings, get_reference_sql, work_done
from vaultloom.quality import health
from vaultloom.queries.audits import vault_health_report


def test_report_splits_tables_across_tasks_and_preserves_session_conf(
    spark, medium, monkeypatch
):
    monkeypatch.setattr(health, "TASK_BYTES", 48 << 10, raising=False)
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}), work_done(
        spark
    ) as metrics:
        original_conf = spark.conf.getAll
        report = vault_health_report(spark, medium).toArrow()
        assert spark.conf.getAll == original_conf
    connection = connect(medium)
    assert_same(
        report,
        connection.sql(get_reference_sql("vault_health_report")).to_arrow_table(),
    )
    assert (
        metrics["per_task"]
        < connection.sql("SELECT count(*) FROM client_sat").fetchall()[0][0]
    )
