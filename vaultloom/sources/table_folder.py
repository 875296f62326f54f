"""Read job inputs from a directory of Parquet tables, each named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from vaultloom.model import Table
from vaultloom.session import configure_session, new_scratch_path
from vaultloom.sources.formats import read_files
from vaultloom.sources.warehouse import Manifest, Part, View, Warehouse


def table_path(folder: str, table: Table) -> str:
    return f"{str(folder).rstrip('/')}/{table.name}.parquet"


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    return read_files(
        configure_session(spark), [table_path(folder, table)], table.schema, "parquet"
    )


def read_tables(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    return [read_table(spark, folder, table) for table in tables]


def create_folder_view(spark: SparkSession, folder: str, *tables: Table) -> View:
    """Create a read-only warehouse view over the given tables in ``folder``."""
    parts = {
        table.name: [Part(table_path(folder, table), attached=True)] for table in tables
    }
    return View(configure_session(spark), Manifest(parts=parts))


def attach_tables(warehouse: Warehouse, folder: str, *tables: Table) -> None:
    """Attach the given tables in ``folder`` to the warehouse without copying their data."""
    with warehouse.transaction() as tx:
        for table in tables:
            tx.attach(table, table_path(folder, table))


def create_scratch_warehouse(
    spark: SparkSession, folder: str, *tables: Table
) -> Warehouse:
    """Create a scratch warehouse seeded with the given tables in ``folder``, leaving the source files unmodified."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    attach_tables(warehouse, folder, *tables)
    return warehouse
