"""Jobs that read, audit, repair and summarise the warehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, when, zeroifnull

from forecourt.functions.legacy_notation import is_json_object, python_repr_to_json
from forecourt.operators import backfill, key_filter, listings, sketches
from forecourt.operators.equipment import extract_equipment_entries
from forecourt.operators.records import flag_known, known_ids
from forecourt.schema import RECORD_COLUMNS
from forecourt.session import materialise_as_table, materialise_with_metrics
from forecourt.settings import DEFAULT_SITE, SiteConfig
from forecourt.sources import outputs
from forecourt.sources.storage import output_folder, stored_bytes
from forecourt.sources.tables import (
    extract,
    read_for_parsing,
    read_path,
    read_table,
    table_path,
)
from forecourt.sources.warehouse import Warehouse


def warehouse_extract(
    spark: SparkSession,
    data_dir: str,
    table: str = "listings",
    columns: Sequence[str] | None = None,
    condition: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Read selected columns of a table with a SQL filter. Defaults to the whole warehouse.

    If `target` is set, the table is read from that path instead of the data directory.
    """
    df = read_path(spark, target or table_path(data_dir, table), table)
    return extract(df, columns, condition)


def recent_german_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the make, model and price of ads from Germany loaded since January 2024."""
    return warehouse_extract(
        spark,
        data_dir,
        columns=["record_id", "date_scraped", "make_orig", "model_orig", "price"],
        condition="location_country_code = 'DE' AND date_scraped >= '2024-01-01'",
    )


def known_record_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record IDs in the warehouse, or an empty DataFrame if it does not exist yet."""
    return Warehouse(spark, table_path(data_dir, "listings")).known_ids()


def known_key_prefilter(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a Bloom filter of warehouse IDs for fetchers, and test each offered ad against it.

    Writes `key_filter` and its `size`. Returns both the exact and Bloom filter membership flags.
    """
    out_dir = output_folder(spark, out_dir, "known_key_prefilter")
    known_ids_df, metrics = materialise_with_metrics(
        known_ids(_read_listings(spark, data_dir)), n_ids=count("*")
    )
    bloom_filter_df = key_filter.build_bloom_filter(
        known_ids_df, key_filter.required_filter_words(metrics["n_ids"])
    )
    stored_filter_df = outputs.overwrite_table(bloom_filter_df, f"{out_dir}/key_filter")
    n_bytes = stored_bytes(
        spark, outputs.current_version_path(spark, f"{out_dir}/key_filter")
    )
    outputs.report_metrics(spark, f"{out_dir}/size", metrics | {"n_bytes": n_bytes})
    offered_ids_df = known_ids(read_table(spark, data_dir, "offers"))
    return key_filter.flag_maybe_known(
        flag_known(offered_ids_df, known_ids_df), stored_filter_df
    )


def empty_column_audit(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compute the completeness of each warehouse column and flag entirely empty columns."""
    completeness_df = listings.compute_column_completeness(
        _read_listings(spark, data_dir, target)
    )
    return completeness_df.withColumn("is_empty", col("n_filled") == 0)


def column_fill_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each column's fill rate by month, and flag drops that point to broken extraction."""
    return listings.compute_monthly_fill_rates(_read_listings(spark, data_dir))


def typed_listings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Build a typed layer over the warehouse, repairing numbers and zip codes. Writes `typed`."""
    out_dir = output_folder(spark, out_dir, "typed_listings")
    typed_df = listings.typed(_read_listings(spark, data_dir, target))
    return outputs.overwrite_table(typed_df, f"{out_dir}/typed")


def warehouse_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    target: str | None = None,
    site: SiteConfig = DEFAULT_SITE,
) -> DataFrame:
    """Backfill nulls in stored ads from their latest logged pages, and return the new values.

    A new `target` is initialised as a copy of listings. Existing values are never overwritten.
    Only the rows of backfilled ads are written, as one atomic upsert of corrections.
    """
    target = (
        target or f"{output_folder(spark, out_dir, 'warehouse_backfill')}/warehouse"
    )
    warehouse = Warehouse.copy_of(_read_listings(spark, data_dir), target)
    pages_df = read_for_parsing(spark, data_dir, "detail_pages")
    page_values_df = materialise_as_table(
        backfill.get_latest_page_values(pages_df, warehouse.known_ids(), site)
    )
    backfilled_df = materialise_as_table(
        backfill.backfill_nulls(warehouse.read(), page_values_df)
    )
    updated_ids_df = backfilled_df.filter("size(fills) > 0").select("record_id")
    if not updated_ids_df.isEmpty():
        corrections_df = backfilled_df.join(updated_ids_df, "record_id", "left_semi")
        warehouse.corrections.upsert(corrections_df.selectExpr(*RECORD_COLUMNS))
    return backfill.get_confirmed_fills(backfilled_df, warehouse.read())


def warehouse_compaction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Compact the warehouse, keeping only each ad's first load. Writes `compacted` and `quarantine`.

    The new table is committed only if the kept, removed and quarantined row counts sum to the
    input row count.
    """
    out_dir = output_folder(spark, out_dir, "warehouse_compaction")
    records_df = _read_listings(spark, data_dir, target)
    quarantined_df = outputs.overwrite_table(
        records_df.filter("record_id IS NULL"), f"{out_dir}/quarantine"
    )
    deduplicated_df = materialise_as_table(listings.first_loads(records_df))
    removal_metrics = (
        deduplicated_df.agg(zeroifnull(F.sum("n_removed")).alias("n_removed"))
        .first()
        .asDict()
    )

    def reconcile_row_counts(compacted_df: DataFrame) -> None:
        row_counts = removal_metrics | {
            "n_kept": compacted_df.count(),
            "n_quarantined": quarantined_df.count(),
        }
        if sum(row_counts.values()) != (n_rows := records_df.count()):
            raise RuntimeError(
                f"compaction does not account for all {n_rows} rows: {row_counts}"
            )

    outputs.overwrite_table(
        deduplicated_df.drop("n_removed"), f"{out_dir}/compacted", reconcile_row_counts
    )
    ad_columns = [
        "date_scraped",
        "ad_url",
        "make_orig",
        "model_orig",
        "price",
        "mileage",
    ]
    return deduplicated_df.select("record_id", *ad_columns, "n_removed")


def legacy_options_migration(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert the warehouse's options from Python dict notation to JSON, and return their entries.

    Writes `migrated`, where unparseable options are null, and `quarantine` with their raw values.
    """
    out_dir = output_folder(spark, out_dir, "legacy_options_migration")
    converted_df = materialise_as_table(
        read_for_parsing(spark, data_dir, "listings")
        .withColumn("json", python_repr_to_json("options"))
        .withColumn("json", when(is_json_object("json"), col("json")))
        .withColumn("options", when(isnull("json"), col("options")))
    )
    unparseable_df = converted_df.filter("options IS NOT NULL")
    outputs.overwrite_table(
        unparseable_df.select("record_id", "date_scraped", "ad_url", "options"),
        f"{out_dir}/quarantine",
    )
    migrated_df = converted_df.withColumn("options", col("json")).drop("json")
    stored_df = outputs.overwrite_table(migrated_df, f"{out_dir}/migrated")
    return extract_equipment_entries(stored_df.filter("record_id IS NOT NULL"))


def approx_distinct_ads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct ads and sellers by make and month, with totals. Writes `sketches`."""
    out_dir = output_folder(spark, out_dir, "approx_distinct_ads")
    sketches_df = sketches.build_distinct_sketches(_read_listings(spark, data_dir))
    return sketches.estimate_distinct_counts(
        outputs.overwrite_table(sketches_df, f"{out_dir}/sketches")
    )


def review_sample(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 1
) -> DataFrame:
    """Draw a reproducible random sample of ads per make for manual review of the extraction."""
    return listings.sample_per_make(_read_listings(spark, data_dir), size, seed)


def _read_listings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    return warehouse_extract(spark, data_dir, target=target)
