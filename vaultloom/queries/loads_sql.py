"""Reference SQL for the single-table loads."""

from vaultloom.queries.common_sql import (
    INTERVAL_COLUMNS,
    last_run_result_sql,
    changed_identities_sql,
    dimension_load_sql,
    hub_load_sql,
    pit_load_sql,
    same_as_load_sql,
    satellite_load_sql,
)

_EFFECTIVITY_LOAD_SQL = satellite_load_sql("client_eff_sat", with_attributes=False)

HUB_LOAD = last_run_result_sql(hub_load_sql())

SAT_LOAD = last_run_result_sql(satellite_load_sql())
SAT_INSERT_CHANGED = last_run_result_sql(
    satellite_load_sql(), where="row_change = 'insert'"
)
SAT_INSERT_DELETED = last_run_result_sql(
    satellite_load_sql(), where="row_change = 'delete'"
)
SAT_CLOSE_SUPERSEDED = last_run_result_sql(
    satellite_load_sql(), where="row_change = 'close'"
)

EFF_SAT_LOAD = last_run_result_sql(_EFFECTIVITY_LOAD_SQL)
EFF_SAT_INSERT_CHANGED = last_run_result_sql(
    _EFFECTIVITY_LOAD_SQL, where="row_change = 'insert'"
)
EFF_SAT_INSERT_DELETED = last_run_result_sql(
    _EFFECTIVITY_LOAD_SQL, where="row_change = 'delete'"
)
EFF_SAT_CLOSE_SUPERSEDED = last_run_result_sql(
    _EFFECTIVITY_LOAD_SQL, where="row_change = 'close'"
)

SAME_AS_LOAD = last_run_result_sql(same_as_load_sql())
SAME_AS_INSERT = last_run_result_sql(same_as_load_sql(), where="row_change = 'insert'")
SAME_AS_DETECT_CHANGED = changed_identities_sql()
SAME_AS_REASSIGN = last_run_result_sql(
    same_as_load_sql(), where="row_change = 'relink'"
)

PIT_LOAD = last_run_result_sql(pit_load_sql(), INTERVAL_COLUMNS)
PIT_INSERT_NEW_VERSION = last_run_result_sql(
    pit_load_sql(), INTERVAL_COLUMNS, "row_change = 'insert'"
)
PIT_CLOSE_SUPERSEDED = last_run_result_sql(
    pit_load_sql(), INTERVAL_COLUMNS, "row_change = 'supersede'"
)
PIT_CLOSE_ENDED = last_run_result_sql(
    pit_load_sql(), INTERVAL_COLUMNS, "row_change = 'end'"
)
PIT_SEED_NEW = last_run_result_sql(
    pit_load_sql(), INTERVAL_COLUMNS, "row_change = 'seed'"
)

DIM_LOAD = last_run_result_sql(dimension_load_sql(), INTERVAL_COLUMNS)
DIM_INSERT = last_run_result_sql(
    dimension_load_sql(), INTERVAL_COLUMNS, "row_change = 'insert'"
)
DIM_SYNC_VALID_TO = last_run_result_sql(
    dimension_load_sql(), INTERVAL_COLUMNS, "row_change = 'update'"
)
