"""Exactly-once streaming writes to the warehouse."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vaultloom.model import Table
from vaultloom.session import temporary_scratch
from vaultloom.sources.warehouse import Transaction, Warehouse


def stream_table(
    spark: SparkSession,
    landing_path: str,
    table: Table,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from a landing directory, using the table's schema."""
    reader = spark.readStream.schema(table.schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_path)


@dataclass(frozen=True)
class StreamJob:
    """A streaming job defined by its input stream, output tables and micro-batch handler.

    Spark replays a batch if the query stops before committing it to the checkpoint. The batch ID is
    therefore committed with the batch's writes, and a batch that is already committed is skipped.
    The ``afterwards`` hook runs after every batch, including replays, and must be idempotent.
    """

    name: str
    warehouse: Warehouse
    stream: DataFrame
    tables: tuple[Table, ...]
    apply: Callable[[Transaction, DataFrame], None]
    output_mode: str = "append"
    afterwards: Callable[[], object] = lambda: None

    @property
    def checkpoint(self) -> str:
        return f"{self.warehouse.location}/_streams/{self.name}"

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query. Without a trigger interval (e.g. '3 minutes'), process available data and stop."""
        with self.warehouse.transaction() as tx:
            tx.create(*self.tables)
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = self.stream.writeStream.outputMode(self.output_mode).trigger(**trigger)
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .foreachBatch(self._write)
            .start()
        )

    def drain(self) -> None:
        """Process all data that has arrived since the job last ran."""
        self.start().awaitTermination()

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        marker_key = f"stream/{self.name}"
        with temporary_scratch(
            self.warehouse.spark
        ), self.warehouse.transaction() as tx:
            last_batch_id = tx.marks.get(marker_key, -1)
            if batch_id < last_batch_id:
                raise RuntimeError(
                    f"The checkpoint {self.checkpoint} is behind the tables that it feeds."
                )
            if batch_id == last_batch_id:
                # A streaming aggregation only saves its state when the batch is evaluated.
                batch_df.write.format("noop").mode("append").save()
            else:
                self.apply(tx, batch_df)
                tx.marks[marker_key] = batch_id
        self.afterwards()
