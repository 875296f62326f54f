"""Replay stored rows as files in a landing directory to feed file-based or streaming jobs."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame

from vaultloom.session import new_scratch_path
from vaultloom.sources.files import HadoopFileSystem

LINE_END = "\n"
CSV_PARTITION_COLUMNS = ("execution_date", "file_name")


def replay_csv_files(lines_df: DataFrame, landing_dir: str) -> None:
    """Recreate the original files from a table of CSV lines, under their run directories.

    No shuffle is performed, so a file whose lines span several tasks gets one part file per task.
    """
    _sort_in_file_order(lines_df).write.partitionBy(*CSV_PARTITION_COLUMNS).text(
        landing_dir, lineSep=LINE_END
    )


def replay_rows_in_batches(
    rows: DataFrame, batch_key: Column, landing_dir: str
) -> Iterator[None]:
    """Replay all rows into ``landing_dir`` as Parquet files, one ``batch_key`` value per iteration."""
    scratch_dir = new_scratch_path(rows.sparkSession, "outbox")
    rows.withColumn("wave", batch_key).write.partitionBy("wave").parquet(scratch_dir)
    return _move_batches_to_landing(
        HadoopFileSystem(rows.sparkSession, scratch_dir), scratch_dir, landing_dir
    )


def replay_csv_files_in_batches(
    lines_df: DataFrame, batch_key: Column, landing_dir: str
) -> Iterator[None]:
    """Replay all CSV files into ``landing_dir``, one ``batch_key`` value per iteration."""
    scratch_dir = new_scratch_path(lines_df.sparkSession, "outbox")
    sorted_df = _sort_in_file_order(lines_df.withColumn("wave", batch_key), ["wave"])
    sorted_df.write.partitionBy("wave", *CSV_PARTITION_COLUMNS).text(
        scratch_dir, lineSep=LINE_END
    )
    return _move_batches_to_landing(
        HadoopFileSystem(lines_df.sparkSession, scratch_dir), scratch_dir, landing_dir
    )


def _sort_in_file_order(
    lines_df: DataFrame, leading_columns: Sequence[str] = ()
) -> DataFrame:
    return lines_df.sortWithinPartitions(
        *leading_columns, *CSV_PARTITION_COLUMNS, "line_no"
    ).select(*leading_columns, *CSV_PARTITION_COLUMNS, "line_text")


def _move_batches_to_landing(
    fs: HadoopFileSystem, scratch_dir: str, landing_dir: str
) -> Iterator[None]:
    fs.make_folder(landing_dir)
    batch_dirs = fs.names(f"{scratch_dir}/wave=*")
    for name in batch_dirs:
        if not fs.move(f"{scratch_dir}/{name}", f"{landing_dir}/{name}"):
            raise FileExistsError(f"{landing_dir}/{name}")
        yield
    if not batch_dirs:
        yield
