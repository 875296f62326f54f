"""Shared constants and helpers for the queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from vaultloom.functions.instants import format_timestamp
from vaultloom.model import LOAD_RUNS, VALID_TO, VAULT_FLOW, Run, Table
from vaultloom.operators.run_log import get_latest_run
from vaultloom.sources.table_folder import read_table

# The run used to stage the source tables, and the timestamp used for as-of queries.
NEXT_RUN = Run("scheduled__2024-10-01T00:00:00+00:00", datetime(2024, 10, 1))
AS_OF_TIME = datetime(2024, 6, 1)

# Fact table whose user IDs are business keys from a single source.
EVENTS = Table("events", "event_id bigint, user_id bigint, ts timestamp_ntz")
EVENT_SOURCE = "front_desk"
CITY = "client_city_desc"


def get_last_vault_run(spark: SparkSession, folder: str) -> Run:
    return get_latest_run(read_table(spark, folder, LOAD_RUNS), VAULT_FLOW)


def format_valid_to(intervals: DataFrame) -> DataFrame:
    return intervals.withColumn(VALID_TO, format_timestamp(VALID_TO))
