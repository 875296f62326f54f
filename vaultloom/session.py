"""Spark session utilities for all jobs: configuration, shared scratch space and concurrency."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from uuid import uuid4

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vaultloom.sources.files import HadoopFileSystem

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Enough for more than five years of runs on a three-minute schedule.
MAX_FETCHED_ROWS = 1_000_000

# Splitting skewed join partitions is worth an extra shuffle; by default Spark skips the optimization if it adds one.
FORCE_OPTIMIZE_SKEWED_JOIN = "spark.sql.adaptive.forceOptimizeSkewedJoin"

# Settings that must be applied before a session starts. The codegen cache fits the few hundred classes
# a run reuses. DataFrame debugging is off because capturing Python call sites slows building column expressions.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scratch_root_override: ContextVar[str | None] = ContextVar("own_scratch", default=None)


def start_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Start a session configured for vault loads. ``master`` defaults to the value set by spark-submit."""
    builder = SparkSession.builder.appName("vaultloom").config(
        map=STARTUP_SETTINGS | (settings or {})
    )
    return configure_session(
        (builder.master(master) if master else builder).getOrCreate()
    )


def configure_session(spark: SparkSession) -> SparkSession:
    """Force skew join optimization unless the option is already set on the session."""
    if spark.conf.get(FORCE_OPTIMIZE_SKEWED_JOIN, None) is None:
        spark.conf.set(FORCE_OPTIMIZE_SKEWED_JOIN, "true")
    return spark


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = (
        _scratch_root_override.get()
        or spark.conf.get(CHECKPOINT_DIR, None)
        or sc.getCheckpointDir()
    )
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="vaultloom-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory shared by all executors."""
    return f"{_get_scratch_root(spark)}/{purpose}-{uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Redirect scratch data to a temporary directory that is deleted on exit.

    Intended for scheduled jobs whose only outputs are the tables they write.
    """
    root = _get_scratch_root(spark)
    with HadoopFileSystem(spark, root).temporary_folder(root) as folder:
        token = _scratch_root_override.set(folder)
        try:
            yield
        finally:
            _scratch_root_override.reset(token)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to shared storage and read them back.

    The result survives executor loss, has no lineage, and has size statistics that Spark can use
    to choose downstream join strategies.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, purpose)
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def estimate_size_in_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate without reading data. For stored tables it is based on file sizes."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the auto broadcast join threshold."""
    return (
        estimate_size_in_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def collect_bounded(rows: DataFrame, description: str) -> list[Row]:
    """Collect a small control dataset, such as a list of runs or sources, to the driver.

    Raises ``ValueError`` rather than truncating if the row count exceeds ``MAX_FETCHED_ROWS``.
    """
    collected_rows = rows.take(MAX_FETCHED_ROWS + 1)
    if len(collected_rows) > MAX_FETCHED_ROWS:
        raise ValueError(f"There are more than {MAX_FETCHED_ROWS:,} {description}.")
    return collected_rows


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python rows, using Arrow so that reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_in_parallel(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, waiting for all to finish before raising any exception."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
