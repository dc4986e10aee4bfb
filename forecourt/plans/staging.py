"""Jobs that stage CSV files and typed records and load them into the warehouse."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from forecourt.functions.text import is_valid_record_id
from forecourt.operators import csv_files, sightings
from forecourt.operators.records import flag_known, with_run_columns
from forecourt.operators.skew import top_n_per_key
from forecourt.operators.taxonomy import wanted_models
from forecourt.schema import RECORD_SCHEMA
from forecourt.session import materialise_as_table, materialise_with_metrics
from forecourt.settings import DEFAULT_SHEET, DEFAULT_SITE, Sheet, SiteConfig
from forecourt.sources import outputs
from forecourt.sources.storage import commits, output_folder
from forecourt.sources.tables import (
    resolve_target_warehouse,
    read_for_parsing,
    read_table,
)
from forecourt.sources.warehouse import Warehouse

_CSV_LOAD_OUTPUT_COLUMNS = """
    file_id record_no record_id date_scraped make_orig model_orig price location_zip vehicle_type
    description
""".split()


def load_new_from_csv(
    files: DataFrame, warehouse: Warehouse, report_dir: str
) -> DataFrame:
    """Append and return the records whose ID is not in the warehouse or an earlier file.

    Overwrites `quarantine` and `counts` in `report_dir`.
    """
    return _load_csv(
        files,
        warehouse,
        report_dir,
        lambda valid_df: csv_files.keep_earliest_file_records(
            valid_df.filter("NOT is_known")
        ),
    )


def load_distinct_from_csv(
    files: DataFrame, warehouse: Warehouse, report_dir: str
) -> DataFrame:
    """Append and return the first record per ID in each file, including IDs already loaded.

    Overwrites `quarantine` and `counts` in `report_dir`. Not idempotent: reloading a file appends
    its records again.
    """
    return _load_csv(
        files,
        warehouse,
        report_dir,
        lambda valid_df: top_n_per_key(
            valid_df, ["file_id", "record_id"], ["record_no"]
        ),
    )


def csv_load_only_new(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Load staged CSV files into `target` or a copy of the warehouse, skipping existing ads."""
    out_dir = output_folder(spark, out_dir, "csv_load_only_new")
    files = read_for_parsing(spark, data_dir, "staged_files")
    appended_df = load_new_from_csv(
        files, resolve_target_warehouse(spark, data_dir, out_dir, target), out_dir
    )
    return appended_df.select(_CSV_LOAD_OUTPUT_COLUMNS)


def csv_load_distinct(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Load staged CSV files into `target` or a copy of the warehouse, deduplicating ads per file.

    Existing ads get an additional row, so use this job for files that refresh them.
    """
    out_dir = output_folder(spark, out_dir, "csv_load_distinct")
    files = read_for_parsing(spark, data_dir, "staged_files")
    appended_df = load_distinct_from_csv(
        files, resolve_target_warehouse(spark, data_dir, out_dir, target), out_dir
    )
    return appended_df.select(_CSV_LOAD_OUTPUT_COLUMNS)


def csv_staging_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the warehouse to `staging` as CSV partitioned by make, and read the files back."""
    staging_path = f"{output_folder(spark, out_dir, 'csv_staging_export')}/staging"
    records_df = read_table(spark, data_dir, "listings").withColumn(
        "make", _folder_name("make_orig")
    )
    outputs.overwrite_csv(records_df, staging_path, folder_by="make")
    return outputs.read_current_csv(spark, staging_path, RECORD_SCHEMA)


def staged_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the header, record format and IDs of each staged CSV file before loading."""
    return csv_files.validate_csv_files(
        read_for_parsing(spark, data_dir, "staged_files")
    )


def keep_first_per_batch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate ads within each batch, keeping the first arrival. Writes `quarantine`."""
    out_dir = output_folder(spark, out_dir, "keep_first_per_batch")
    staged_df = _read_staged_with_key(spark, data_dir, out_dir)
    return sightings.deduplicate_within_batch(
        staged_df, "row_id", "scraped_at", "ad_title", "price", "mileage"
    )


def staged_record_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    target: str | None = None,
    site: SiteConfig = DEFAULT_SITE,
) -> DataFrame:
    """Append each new ad's first typed record to `target` or a copy of the warehouse, as strings.

    Returns the appended rows as stored. Writes `quarantine`.
    """
    out_dir = output_folder(spark, out_dir, "staged_record_load")
    warehouse = resolve_target_warehouse(spark, data_dir, out_dir, target)
    deduplicated_df = sightings.deduplicate_by_arrival(
        _read_staged_with_key(spark, data_dir, out_dir)
    )
    new_df = deduplicated_df.join(warehouse.known_ids(), "record_id", "left_anti")
    commit_path = warehouse.append(
        with_run_columns(new_df, "scraped_at", site), "staged"
    )
    return warehouse.read_commits([commit_path])


def taxonomy_year_filter(
    spark: SparkSession, data_dir: str, sheet: Sheet = DEFAULT_SHEET
) -> DataFrame:
    """Filter staged records to the taxonomy's selected models and registration year limits."""
    models_df = wanted_models(read_table(spark, data_dir, "taxonomy"), sheet)
    return sightings.filter_to_plan(
        read_table(spark, data_dir, "staged_records"), models_df
    )


def listing_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert staged records into `current_ads`, initialising it from the warehouse on first use."""
    table_path = f"{output_folder(spark, out_dir, 'listing_upsert')}/current_ads"
    if not commits(spark, table_path):
        listings_df = read_table(spark, data_dir, "listings")
        outputs.overwrite_table(sightings.get_current_state(listings_df), table_path)
    current_df = outputs.read_current_table(spark, table_path)
    merged_df = sightings.merge_sightings(
        current_df, read_table(spark, data_dir, "staged_records")
    )
    return outputs.overwrite_table(merged_df, table_path)


def price_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build each ad's price history with validity intervals (SCD Type 2). Writes `history`."""
    out_dir = output_folder(spark, out_dir, "price_history")
    history_df = sightings.build_price_history(
        read_table(spark, data_dir, "staged_records")
    )
    return outputs.overwrite_table(history_df, f"{out_dir}/history")


def _load_csv(
    files: DataFrame,
    warehouse: Warehouse,
    report_dir: str,
    select_records: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    records_df, counts = materialise_with_metrics(
        flag_known(csv_files.parse_staged_csv_records(files), warehouse.known_ids()),
        n_records=count("*"),
        n_rejected=count("flaw"),
        n_known_records=expr("count_if(is_known AND flaw IS NULL)"),
    )
    rejected_df = records_df.filter("flaw IS NOT NULL").selectExpr(
        *csv_files.RECORD_POSITION_COLUMNS, "file_name", "flaw AS reason", "csv_record"
    )
    outputs.overwrite_table(rejected_df, f"{report_dir}/quarantine")
    selected_df = materialise_as_table(
        select_records(records_df.filter("flaw IS NULL"))
    )
    counts["n_written"] = warehouse.read_commits(
        [warehouse.append(selected_df, "csv")]
    ).count()
    outputs.report_metrics(files.sparkSession, f"{report_dir}/counts", counts)
    return selected_df.drop("flaw", "csv_record", "is_known")


def _read_staged_with_key(
    spark: SparkSession, data_dir: str, out_dir: str
) -> DataFrame:
    staged_df = read_table(spark, data_dir, "staged_records")
    outputs.overwrite_table(
        staged_df.filter(~is_valid_record_id()).distinct(), f"{out_dir}/quarantine"
    )
    return staged_df.filter(is_valid_record_id())


def _folder_name(make_col: str) -> Column:
    """Encode the lowercased make as a filesystem-safe, collision-free partition value."""
    encoded_expr = f"url_encode(lower({make_col}))"
    return expr(
        f"IF(length({encoded_expr}) > 80, left({encoded_expr}, 48) || '-' || md5({encoded_expr}), {encoded_expr})"
    )
