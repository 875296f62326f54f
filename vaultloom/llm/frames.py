"""Helpers for running NumPy code over DataFrames in size-bounded batches and materializing intermediate tables."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vaultloom.llm.arrays import lengths_to_offsets, run_starts
from vaultloom.session import configure_session, new_scratch_path

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Small enough that the arrays derived from one chunk of text fit in the CPU cache.
PORTION_BYTES = 1 << 18
CELLS_SUMMED_TOGETHER = 1 << 15
# 40 MB of ids.
MAX_BROADCAST_IDS = 5_000_000

Batches = Iterator[pa.RecordBatch]


def _configure_arrow_batches(spark: SparkSession) -> None:
    """Default to small Arrow batches unless the session already sets a batch size."""
    if configure_session(spark).conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, "4m")


def temp_column_name() -> str:
    """Return a unique column name that does not collide with any input column."""
    return f"_{uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write a corpus-sized intermediate table to shared storage as zstd Parquet and read it back.

    The result survives executor loss. Upstream shuffle files are cleaned up immediately, so a job's
    peak disk usage is that of its largest step rather than the sum of all steps.
    """
    spark = configure_session(rows.sparkSession)
    path = new_scratch_path(spark, label)
    previous_setting = spark.conf.get(RELEASE_SHUFFLES)
    spark.conf.set(RELEASE_SHUFFLES, "true")
    try:
        rows.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(RELEASE_SHUFFLES, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str | int = "text"
) -> Batches:
    """Split batches at row boundaries into chunks with about ``PORTION_BYTES`` of data in ``column``."""
    for batch in batches:
        row_bytes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in pairwise(
            [
                *run_starts(lengths_to_offsets(row_bytes)[:-1] // PORTION_BYTES),
                len(batch),
            ]
        ):
            yield batch.slice(start, end - start)


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield columns in ``schema`` order."""
    _configure_arrow_batches(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return rows.mapInArrow(map_partition, schema)


def with_batch_columns(
    rows: DataFrame,
    func: Callable[..., Sequence],
    schema: str,
    *input_cols: str | Column,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to chunks of ``input_cols``.

    The first input must be a text column. Only the input columns are serialized to Python.
    """
    _configure_arrow_batches(rows.sparkSession)
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(columns), names=[str(i) for i in range(len(columns))]
        )
        results = [
            pa.record_batch(list(func(*chunk.columns)), schema=arrow_schema)
            for chunk in split_batches([batch], 0)
        ]
        return pa.concat_batches(results).to_struct_array()

    # Spark would inline a deterministic UDF into every filter on its result and evaluate it twice.
    batch_udf = F.arrow_udf(apply_in_chunks, return_type).asNondeterministic()
    result_col = temp_column_name()
    output_cols = {name: F.col(result_col)[name] for name in return_type.names}
    return (
        rows.withColumn(result_col, batch_udf(*input_cols))
        .withColumns(output_cols)
        .drop(result_col)
    )


def attach(
    rows: DataFrame, lookup_df: DataFrame, on: Mapping[str, Column]
) -> tuple[DataFrame, str]:
    """Left-join ``lookup_df`` as a uniquely named struct column, and return the result and that column's name.

    ``on`` maps each join key in ``lookup_df`` to an expression over ``rows``. The join is null-safe.
    """
    struct_col = temp_column_name()
    key_aliases = {temp_column_name(): key for key in on}
    struct_df = lookup_df.select(
        *[F.col(key).alias(alias) for alias, key in key_aliases.items()],
        F.struct("*").alias(struct_col),
    )
    return (
        rows.join(
            struct_df,
            [on[key].eqNullSafe(F.col(alias)) for alias, key in key_aliases.items()],
            "left",
        ).drop(*key_aliases),
        struct_col,
    )


def split_by_fact_ids(
    docs: DataFrame, lookup_df: DataFrame, doc_id: Column
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into rows that may match ``lookup_df`` and unmatched rows, whose text can skip the shuffle.

    ``lookup_df`` is counted, so it should be materialized. Up to ``MAX_BROADCAST_IDS`` ids are broadcast;
    above that limit, all rows are candidates and the second DataFrame is empty.
    """
    if lookup_df.count() > MAX_BROADCAST_IDS:
        return docs, docs.where(F.lit(False))
    id_col = temp_column_name()
    ids_df = F.broadcast(lookup_df.select(F.coalesce("doc_id", F.lit(0)).alias(id_col)))
    join_condition = F.coalesce(doc_id, F.lit(0)) == F.col(id_col)
    return docs.join(ids_df, join_condition, "left_semi"), docs.join(
        ids_df, join_condition, "left_anti"
    )


def attach_sparse(
    docs: DataFrame, lookup_df: DataFrame, on: Mapping[str, Column]
) -> tuple[DataFrame, str]:
    """Like ``attach``, for a materialized lookup table whose ``doc_id`` covers only a subset of the documents."""
    candidates_df, unmatched_df = split_by_fact_ids(docs, lookup_df, on["doc_id"])
    joined_df, struct_col = attach(candidates_df, lookup_df, on)
    return joined_df.union(unmatched_df.withColumn(struct_col, F.lit(None))), struct_col


def rebatch_by_key(batches: Batches, key: str, size: int) -> Batches:
    """Regroup batches sorted by ``key`` into batches of about ``size`` bytes, keeping each key's rows together."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        key_starts = run_starts(batch[key].to_numpy())
        if buffer and buffer[-1][key][-1] == batch[key][0]:
            key_starts = key_starts[1:]
        byte_offsets = sum(chunk.nbytes for chunk in buffer) + key_starts * (
            batch.nbytes / len(batch)
        )
        row_offset, byte_limit = 0, size
        while (split_idx := np.searchsorted(byte_offsets, byte_limit)) < len(
            key_starts
        ):
            yield pa.concat_batches(
                [*buffer, batch.slice(row_offset, key_starts[split_idx] - row_offset)]
            )
            buffer, row_offset, byte_limit = (
                [],
                key_starts[split_idx],
                byte_offsets[split_idx] + size,
            )
        buffer.append(batch.slice(row_offset))
    if buffer:
        yield pa.concat_batches(buffer)


def count_buckets(
    rows: DataFrame,
    bucket_func: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    size: int,
    column: str = "text",
) -> np.ndarray:
    """Return a histogram with ``size`` buckets of the indices that ``bucket_func`` yields for chunks of ``rows``.

    Each task computes partial counts. These are then merged slice by slice, in parallel, so that
    only the totals are collected to the driver.
    """

    def count_partition(batches: Batches) -> Iterator[Sequence]:
        counts = np.zeros(size, np.int64)
        for chunk in split_batches(batches, column):
            for buckets in bucket_func(chunk):
                np.add.at(counts, buckets, 1)
        for offset in range(0, size, CELLS_SUMMED_TOGETHER):
            if (counts_slice := counts[offset : offset + CELLS_SUMMED_TOGETHER]).any():
                yield [offset], [compress_counts(counts_slice)]

    def merge_counts(batches: Batches) -> Iterator[Sequence]:
        sums = defaultdict(int)
        for batch in batches:
            for offset, compressed in zip(*batch.to_pydict().values()):
                sums[offset] += decompress_counts(offset, compressed)
        yield list(sums), [compress_counts(counts) for counts in sums.values()]

    def compress_counts(counts: np.ndarray) -> bytes:
        return pa.compress(
            counts.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True
        )

    def decompress_counts(offset: int, compressed: bytes) -> np.ndarray:
        byte_planes = pa.decompress(
            compressed, 8 * min(CELLS_SUMMED_TOGETHER, size - offset), "zstd"
        )
        return (
            np.frombuffer(byte_planes, np.uint8)
            .reshape(8, -1)
            .T.copy()
            .view(np.int64)
            .ravel()
        )

    schema = "first long, counts binary"
    totals = np.zeros(size, np.int64)
    for offset, compressed in map_batches(
        map_batches(rows, count_partition, schema).repartition("first"),
        merge_counts,
        schema,
    ).collect():
        totals[offset : offset + CELLS_SUMMED_TOGETHER] = decompress_counts(
            offset, compressed
        )
    return totals
