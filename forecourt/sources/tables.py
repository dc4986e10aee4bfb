"""Readers for the input tables, which always use an explicit schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators.skew import repartition_for_parallelism
from forecourt.schema import TABLE_SCHEMAS
from forecourt.sources import storage
from forecourt.sources.warehouse import Warehouse

_ROW_KEYS = {
    "search_pages": "fetch_id",
    "detail_pages": "fetch_id",
    "staged_files": "file_id",
    "listings": "ad_url",
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of `table` in `data_dir`, either a Parquet file or a directory of them."""
    return f"{data_dir}/{table}.parquet"


def read_path(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read the Parquet data at `path` with the schema of `table`. Raise if it is missing.

    `listings` is read as a warehouse, including all appends and corrections.
    """
    if (
        table == "listings"
        and storage.exists(spark, path)
        and not storage.is_file(spark, path)
    ):
        return Warehouse(spark, path).read()
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `table` from `data_dir`."""
    return read_path(spark, table_path(data_dir, table), table)


def read_for_parsing(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `table` from `data_dir` with enough partitions to parse its text on all cores."""
    reader = spark.read.schema(TABLE_SCHEMAS[table]).option("recursiveFileLookup", True)
    scan = reader.parquet(table_path(data_dir, table))
    return repartition_for_parallelism(
        read_table(spark, data_dir, table), _ROW_KEYS[table], scan=scan
    )


def read_all_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the warehouse, unioned with the second crawl's `broker_listings` if present."""
    listings = read_table(spark, data_dir, "listings")
    if not storage.exists(spark, table_path(data_dir, "broker_listings")):
        return listings
    broker_listings = read_table(spark, data_dir, "broker_listings").drop("row_id")
    return listings.unionByName(broker_listings, allowMissingColumns=True)


def resolve_target_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str, target: str | None
) -> Warehouse:
    """Return the warehouse at `target` or, if unset, a dry-run copy of `listings` in `out_dir`."""
    if target:
        return Warehouse(spark, target)
    return Warehouse.copy_of(
        read_table(spark, data_dir, "listings"), f"{out_dir}/warehouse"
    )


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int
) -> DataFrame:
    """Read `table` from `data_dir` as a streaming file source."""
    path = table_path(data_dir, table)
    if storage.is_file(spark, path):
        # The file source requires a directory or a glob, so match a single file with a glob.
        path = table_path(data_dir, "{" + table + "}")
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)


def extract(
    df: DataFrame, columns: Sequence[str] | None = None, condition: str | None = None
) -> DataFrame:
    """Filter by a SQL `condition` and select `columns`. Defaults to all rows and columns."""
    filtered = df.filter(condition) if condition else df
    return filtered.select(*columns) if columns else filtered
