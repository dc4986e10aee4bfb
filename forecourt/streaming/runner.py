"""Helpers for running a streaming query from its checkpoint and awaiting termination."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from forecourt.session import empty_table
from forecourt.sources import storage
from forecourt.sources.tables import stream_table


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and micro-batch size settings for a streaming query.

    Without an `interval`, the job processes all available files and then returns. With one, such
    as '1 minute', it polls for new files until the query is stopped.
    """

    files_per_batch: int = 10_000
    interval: str | None = None

    def read(self, spark: SparkSession, data_dir: str, table: str) -> DataFrame:
        """Read `table` from `data_dir` as a stream."""
        return stream_table(spark, data_dir, table, self.files_per_batch)

    def run(self, writer: DataStreamWriter, out_dir: str) -> None:
        """Run a query from its checkpoint in `out_dir` until it terminates. Failures propagate."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = writer.trigger(**trigger).start(
            checkpointLocation=f"{out_dir}/progress"
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


AVAILABLE_NOW = TriggerConfig()


@dataclass(frozen=True)
class BatchLog:
    """A Parquet table partitioned by batch ID. Writes are idempotent when a batch is replayed."""

    spark: SparkSession
    root: str

    def add(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write the batch's partition if it does not exist yet and return the stored rows."""
        storage.commit_if_absent(
            self.spark, self.root, f"batch={batch_id}", df.write.parquet
        )
        return self.spark.read.schema(df.schema).parquet(
            f"{self.root}/batch={batch_id}"
        )

    def read(self, schema: str | StructType) -> DataFrame:
        """Read the rows of all batches."""
        if not storage.exists(self.spark, self.root):
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.root).drop("batch")

    def before(self, batch_id: int, schema: StructType) -> DataFrame:
        """Read the rows of all batches before `batch_id`."""
        if batch_id == 0:
            return empty_table(self.spark, schema)
        df = self.spark.read.schema(schema).parquet(self.root)
        return df.filter(f"batch < {batch_id}").drop("batch")


def build_update_writer(
    aggregated: DataFrame, write_batch: Callable[[DataFrame], None]
) -> DataStreamWriter:
    """Build an update-mode writer that passes each batch's changed aggregates to `write_batch`.

    The last batch is replayed after a failure, so `write_batch` must be idempotent.
    """
    return aggregated.writeStream.outputMode("update").foreachBatch(
        lambda df, _: write_batch(df)
    )
