"""Streaming ingestion of ads from detail pages into the warehouse."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from forecourt.operators.merge import merge_records_without_cards
from forecourt.operators.records import to_records, flag_known
from forecourt.operators.skew import top_n_per_key, repartition_for_parallelism
from forecourt.session import materialise, materialise_with_metrics
from forecourt.settings import DEFAULT_SITE, SiteConfig
from forecourt.sources.keyed_table import KeyedTable
from forecourt.sources.outputs import build_metrics_row
from forecourt.sources.storage import output_folder
from forecourt.sources.tables import resolve_target_warehouse
from forecourt.sources.warehouse import Warehouse
from forecourt.streaming.runner import AVAILABLE_NOW, BatchLog, TriggerConfig


@dataclass(frozen=True)
class DetailIngestSink:
    """A `foreachBatch` sink that writes each new ad's record from its earliest fetch in the log.

    In addition to the warehouse, it writes `quarantine`, `batch_counts` and `origins` in `out_dir`.
    """

    warehouse: Warehouse
    out_dir: str
    site: SiteConfig = DEFAULT_SITE

    @property
    def origins(self) -> KeyedTable:
        """Lineage table that maps each record added by this stream to its source fetch."""
        schema = "record_id string, fetch_id bigint"
        return KeyedTable(
            self.warehouse.spark, f"{self.out_dir}/origins", schema, ("record_id",)
        )

    def __call__(self, fetches: DataFrame, batch_id: int) -> None:
        """Write one micro-batch.

        Replays must be idempotent, which depends on the write order. Origins are written after
        corrections, because updated origins would make a replay skip those corrections. The append
        comes last, because it makes the batch's ads count as known.
        """
        merged, page_counts = materialise_with_metrics(
            merge_records_without_cards(
                repartition_for_parallelism(fetches, "fetch_id"),
                ["fetch_id", "url"],
                self.site,
            ),
            n_read=count("*"),
            n_rejected=expr("count_if(status != 'ok')"),
        )
        earliest_records = top_n_per_key(
            merged.filter("status = 'ok'"), ["record_id"], ["fetch_id"]
        )
        record_ids = materialise(merged.select("record_id"))
        origins = self.origins.read(near=record_ids).toDF(
            "record_id", "stored_fetch_id"
        )
        changes, change_counts = materialise_with_metrics(
            flag_known(earliest_records, self.warehouse.known_ids(near=record_ids))
            .join(origins, "record_id", "left")
            .filter("NOT is_known OR fetch_id < stored_fetch_id"),
            n_written=expr("count_if(NOT is_known)"),
            n_corrected=expr("count_if(is_known)"),
        )

        rejected = merged.filter("status != 'ok'").selectExpr(
            "fetch_id", "url", "status AS reason"
        )
        self._record("quarantine", batch_id, rejected)
        self._record(
            "batch_counts",
            batch_id,
            build_metrics_row(fetches.sparkSession, page_counts | change_counts),
        )
        if change_counts["n_corrected"]:
            self.warehouse.corrections.upsert(to_records(changes.filter("is_known")))
        if any(change_counts.values()):
            self.origins.upsert(changes.select("record_id", "fetch_id"))
        if change_counts["n_written"]:
            self.warehouse.append(changes.filter("NOT is_known"), "stream")

    def _record(self, table: str, batch_id: int, df: DataFrame) -> None:
        BatchLog(self.warehouse.spark, f"{self.out_dir}/{table}").add(batch_id, df)


def stream_detail_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    site: SiteConfig = DEFAULT_SITE,
    target: str | None = None,
) -> DataFrame:
    """Stream detail pages into `target` or a copy of the warehouse and return the added records."""
    out_dir = output_folder(spark, out_dir, "stream_detail_ingest")
    warehouse = resolve_target_warehouse(spark, data_dir, out_dir, target)
    sink = DetailIngestSink(warehouse, out_dir, site)
    pace.run(
        pace.read(spark, data_dir, "detail_pages").writeStream.foreachBatch(sink),
        out_dir,
    )
    added_records = sink.origins.read().join(warehouse.read(), "record_id")
    vehicle_columns = [
        "make_orig",
        "model_orig",
        "price",
        "mileage",
        "production_year",
        "condition",
    ]
    return added_records.select(
        "record_id", "fetch_id", "date_scraped", "ad_url", *vehicle_columns, "seller_id"
    )
