"""Test that table stats count distinct keys exactly without shuffling them as hex strings."""

from tests.support import OID, at, key, row_multiset, overwrite_table, work_done
from vaultloom import CLIENT, VaultLoader
from vaultloom.quality.run_reports import compute_table_stats


def test_key_encoding_reduces_shuffle_bytes_without_collisions(spark, warehouse):
    # Synthetic malformed keys; each would collide with another if naively decoded as hex or cast to bytes.
    malformed_keys = [
        key(0).upper(),
        f"{key(0)}\n",
        "",
        "a",
        "0a",
        "x",
        "a" * 16,
        "61" * 16,
    ]
    keys = [*map(key, range(20_000)), *malformed_keys]
    VaultLoader(warehouse).create_tables()
    overwrite_table(
        warehouse,
        CLIENT.hub,
        [("run", at(0), OID, 0, hub_key) for hub_key in [*keys, key(1), None]],
    )
    with work_done(spark) as metrics:
        counts = row_multiset(
            compute_table_stats(warehouse.view(), "run"),
            "table_name",
            "row_count",
            "key_count",
        )
    assert ("client_hub", len(keys) + 2, len(keys)) in counts
    assert metrics["shuffled_bytes"] < 32 * len(keys)
