"""Test the shuffle cost of diffing a snapshot against a satellite."""

from tests.support import OID, at, client, make_df, key, row_multiset, run_at, work_done
from vaultloom import CLIENT
from vaultloom.operators import satellite, staging

LARGE_ROW_COUNT = 1000


def test_diff_snapshot_shuffles_each_input_row_once(spark):
    previous_df, current_df = (
        staging.with_hashes(
            make_df(
                spark,
                CLIENT.staging,
                [
                    (at(offset), OID, *client(offset + n))
                    for n in range(LARGE_ROW_COUNT)
                ],
            )
        )
        for offset in (0, 1)
    )
    with work_done(spark) as metrics:
        diff_df = satellite.diff_snapshot(
            satellite.to_satellite_rows(previous_df, run_at(0)), current_df
        )
        actual = row_multiset(diff_df, "client_rk", "changed", "vanished")
    assert actual == {(key(0), False, True): 1, (key(LARGE_ROW_COUNT), True, False): 1}
    assert metrics["shuffled"] < 2.1 * LARGE_ROW_COUNT
