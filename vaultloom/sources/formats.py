"""Read and write tables using their declared schema and file format."""

from pyspark.sql import DataFrame, SparkSession

# CSV options that round-trip every value except empty strings, which are read back as null.
LOSSLESS_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    # By default this is the NUL character, which the reader would then drop from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS'+00:00'",
}

# Vault data is mostly hex-encoded hashes. Snappy does not compress them; Zstandard level 1 halves their size.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}

FORMAT_OPTIONS = {"parquet": PARQUET_OPTIONS, "csv": LOSSLESS_CSV_OPTIONS}


def read_files(
    spark: SparkSession, paths: list[str], schema: str, file_format: str
) -> DataFrame:
    return spark.read.option("mode", "FAILFAST").load(
        paths, file_format, schema, **FORMAT_OPTIONS[file_format]
    )


def write_files(
    rows: DataFrame, folder: str, file_format: str, partition_by: str | None = None
) -> None:
    """Write ``rows`` to a new directory, failing rather than overwriting if it already exists."""
    rows.write.save(
        folder,
        file_format,
        "errorifexists",
        partition_by,
        **FORMAT_OPTIONS[file_format]
    )
