"""Streaming jobs over staged records. Late-arriving records are always processed."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.functions.text import is_valid_record_id
from forecourt.operators.records import known_ids
from forecourt.operators.sightings import deduplicate_by_arrival, summarise_prices
from forecourt.operators.skew import bloom_prefilter
from forecourt.sources.keyed_table import KeyedTable
from forecourt.sources.storage import output_folder
from forecourt.sources.tables import read_table
from forecourt.streaming.runner import (
    AVAILABLE_NOW,
    BatchLog,
    TriggerConfig,
    build_update_writer,
)


def stream_new_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Keep the earliest staged record of each ad that is not in the warehouse.

    Writes `new_records` and `quarantine`. Deduplication uses the output table, so executors keep no
    state of all IDs, and an earlier record that arrives late replaces the stored one. Stored IDs
    are prefiltered so that only those that may be in the batch are shuffled.
    """
    out_dir = output_folder(spark, out_dir, "stream_new_records")
    staged = pace.read(spark, data_dir, "staged_records")
    table = KeyedTable(spark, f"{out_dir}/new_records", staged.schema, ("record_id",))
    quarantine = BatchLog(spark, f"{out_dir}/quarantine")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        invalid_records = batch.filter(~is_valid_record_id())
        already_quarantined = bloom_prefilter(
            quarantine.before(batch_id, staged.schema), invalid_records, ["row_id"]
        )
        quarantine.add(
            batch_id,
            invalid_records.distinct().join(already_quarantined, "row_id", "left_anti"),
        )

        record_ids = batch.select("record_id")
        existing_listings = bloom_prefilter(
            read_table(spark, data_dir, "listings"), record_ids, ["record_id"]
        )
        stored_row_ids = table.read(near=record_ids).selectExpr(
            "record_id", "row_id AS kept_row_id"
        )
        table.upsert(
            deduplicate_by_arrival(batch)
            .join(known_ids(existing_listings), "record_id", "left_anti")
            .join(stored_row_ids, "record_id", "left")
            .filter("kept_row_id IS NULL OR row_id < kept_row_id")
            .select(*staged.columns)
        )

    pace.run(staged.writeStream.foreachBatch(process_batch), out_dir)
    vehicle_columns = ["make_orig", "model_orig", "price"]
    return table.read().select(
        "record_id", "row_id", "batch_id", "scraped_at", *vehicle_columns
    )


def stream_latest_price(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Keep each ad's latest, lowest and highest price up to date. Writes `latest_prices`."""
    out_dir = output_folder(spark, out_dir, "stream_latest_price")
    summaries = summarise_prices(pace.read(spark, data_dir, "staged_records"))
    table = KeyedTable(
        spark, f"{out_dir}/latest_prices", summaries.schema, ("record_id",)
    )
    pace.run(build_update_writer(summaries, table.upsert), out_dir)
    return table.read()
