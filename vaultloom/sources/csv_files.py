"""Read incoming CSV files as rows of ``execution_date``, ``file_name`` and ``line_text``.

An input is either a single file or a ``file_name=<name>`` directory of part files. In a landing
directory, inputs are stored under ``execution_date=<time>``, following Spark's partition naming.
"""

from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from vaultloom.functions.instants import timestamp_literal
from vaultloom.model import Entity, Table
from vaultloom.operators.relational import lookup_join
from vaultloom.sources.files import HadoopFileSystem

RUN_FOLDER_PREFIX = "execution_date="


def lines_table(entity: Entity) -> Table:
    """Return the table definition for raw CSV files, with one row per line."""
    return entity.table(
        "csv_lines",
        "file_name string, line_no bigint, execution_date timestamp_ntz, line_text string",
    )


def _text(
    reader: DataFrameReader | DataStreamReader, folder: str, line_sep: str | None
) -> DataFrame:
    return reader.schema("line_text string").text(
        folder, lineSep=line_sep, recursiveFileLookup=True
    )


def _url_decode(text: Column) -> Column:
    return F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _extract_partition_value(column_name: str) -> Column:
    # Decode twice: the value is escaped once in the directory name and again in the URI.
    path = F.col("_metadata.file_path")
    prefix = f"/{column_name}="
    encoded_value = F.substring_index(F.substring_index(path, prefix, -1), "/", 1)
    return F.when(path.contains(prefix), _url_decode(_url_decode(encoded_value)))


def _extract_file_name() -> Column:
    return F.coalesce(
        _extract_partition_value("file_name"), _url_decode(F.col("_metadata.file_name"))
    ).alias("file_name")


def read_lines(
    spark: SparkSession, folder: str, run_time: datetime, line_sep: str | None = None
) -> DataFrame:
    """Read all lines of one run's files. If ``line_sep`` is omitted, any standard line ending is accepted."""
    return _text(spark.read, folder, line_sep).select(
        timestamp_literal(run_time).alias("execution_date"),
        _extract_file_name(),
        "line_text",
    )


def read_numbered_lines(
    spark: SparkSession, folder: str, run_time: datetime, line_sep: str | None = None
) -> DataFrame:
    """Read lines like ``read_lines`` and add a ``line_no`` column."""
    return add_line_numbers(
        _with_split_metadata(
            _text(spark.read, folder, line_sep), timestamp_literal(run_time)
        )
    )


def stream_lines(
    spark: SparkSession, landing_dir: str, line_sep: str | None = None
) -> DataFrame:
    """Stream lines from incoming files, each with its input split metadata and its run directory's timestamp."""
    run_time = _extract_partition_value("execution_date").cast("timestamp_ntz")
    return _with_split_metadata(
        _text(spark.readStream, landing_dir, line_sep), run_time
    )


def add_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add ``line_no`` to complete input files in read order. A first pass counts the lines in each input split."""
    file_keys = ["execution_date", "file_name"]
    split_keys = ["execution_date", "file_name", "path", "first_byte"]
    lines_df = lines_df.withColumn("position", F.monotonically_increasing_id())
    splits_df = lines_df.groupBy(*split_keys).agg(
        F.count("*").alias("lines"), F.max("position").alias("last_position")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy(*file_keys).orderBy("path", "first_byte")
    )
    offsets_df = splits_df.select(
        *split_keys, (last_line_no - F.col("last_position")).alias("offset")
    )
    return lookup_join(lines_df, offsets_df, split_keys, "inner").selectExpr(
        "file_name", "position + offset AS line_no", "execution_date", "line_text"
    )


def _with_split_metadata(lines_df: DataFrame, run_time: Column) -> DataFrame:
    split_columns = F.col("_metadata.file_path").alias("path"), F.col(
        "_metadata.file_block_start"
    ).alias("first_byte")
    return lines_df.select(
        run_time.alias("execution_date"),
        _extract_file_name(),
        *split_columns,
        "line_text",
    )


def list_run_folders(spark: SparkSession, landing_dir: str) -> dict[datetime, str]:
    """Return the run directories under ``landing_dir``, keyed by run time, oldest first."""
    names = HadoopFileSystem(spark, landing_dir).names(
        f"{landing_dir}/{RUN_FOLDER_PREFIX}*"
    )
    names_by_time = {
        datetime.fromisoformat(unquote(name.removeprefix(RUN_FOLDER_PREFIX))): name
        for name in names
    }
    return {
        run_time: f"{landing_dir}/{names_by_time[run_time]}"
        for run_time in sorted(names_by_time)
    }
