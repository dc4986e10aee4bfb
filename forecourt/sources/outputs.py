"""Versioned tables and reports that are overwritten on every run.

Each overwrite commits a new numbered version in the output directory, and the highest number is
the current version. A failed run therefore leaves the previous version intact, and readers never
see a mix of versions. Expiring old versions is left to the storage retention policy.
"""

import logging
import re
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_extract

from forecourt.sources import storage

log = logging.getLogger(__name__)

_VERSION_LABEL = "version"
_VERSION_PATH_PATTERN = rf"(.*)/[0-9]+-{_VERSION_LABEL}(?:/|$)"

# Quotes are escaped by doubling; backslashes, carriage returns and NUL characters are literal.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def current_version_path(spark: SparkSession, root: str) -> str:
    """Return the path to the current version of the output at `root`."""
    versions = storage.commits(spark, root)
    if not versions:
        raise FileNotFoundError(f"nothing has been written to {root}")
    return versions[-1]


def filter_current_versions(
    files_df: DataFrame, path_col: str, base_path: str
) -> DataFrame:
    """Filter out files whose path in `path_col` belongs to a superseded version.

    Returns `files_df` unchanged if `base_path`, the root of the file listing, is inside a version.
    """
    if re.match(_VERSION_PATH_PATTERN, base_path):
        return files_df
    root_col, version_col = (
        regexp_extract(path_col, _VERSION_PATH_PATTERN, group) for group in (1, 0)
    )
    roots = files_df.filter(root_col != "").select(root_col).distinct().collect()
    current_paths = [
        f"{current_version_path(files_df.sparkSession, path)}/" for (path,) in roots
    ]
    return files_df.filter(version_col.isin("", *current_paths))


def overwrite_table(
    df: DataFrame, root: str, validate: Callable[[DataFrame], None] | None = None
) -> DataFrame:
    """Write `df` as the current version of a Parquet table, and return the stored rows.

    `validate` runs on the written rows before the commit, and can raise to keep the old version.
    """
    spark = df.sparkSession
    reader = spark.read.schema(df.schema)

    def write_and_validate(path: str) -> None:
        df.write.parquet(path)
        if validate:
            validate(reader.parquet(path))

    return reader.parquet(
        storage.commit_next(spark, root, write_and_validate, _VERSION_LABEL)
    )


def read_current_table(spark: SparkSession, root: str) -> DataFrame:
    """Read the current version of a table written by `overwrite_table` or `report_metrics`."""
    return spark.read.parquet(current_version_path(spark, root))


def overwrite_csv(df: DataFrame, root: str, folder_by: str | None = None) -> None:
    """Write `df` as the current version of a CSV report, optionally partitioned by `folder_by`."""
    if folder_by:
        # Rebalance to write small partitions as one file and split large ones across several.
        writer = df.hint("rebalance", folder_by).write.partitionBy(folder_by)
    else:
        writer = df.write
    writer = writer.options(
        **_CSV_DIALECT,
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    storage.commit_next(df.sparkSession, root, writer.csv, _VERSION_LABEL)


def read_current_csv(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Read the current version of a CSV report written by `overwrite_csv`."""
    reader = spark.read.schema(schema).options(
        **_CSV_DIALECT, multiLine=True, recursiveFileLookup=True, mode="FAILFAST"
    )
    return reader.csv(current_version_path(spark, root))


def build_metrics_row(
    spark: SparkSession, metrics: Mapping[str, float | None]
) -> DataFrame:
    """Build a single-row DataFrame with one column per metric."""
    columns = [
        lit(value).cast("bigint" if isinstance(value, int) else "double").alias(name)
        for name, value in metrics.items()
    ]
    return spark.range(1, numPartitions=1).select(columns)


def report_metrics(
    spark: SparkSession, root: str, metrics: Mapping[str, float | None]
) -> None:
    """Log a run's metrics and write them as a single-row table."""
    log.info("%s: %s", root, dict(metrics))
    storage.commit_next(
        spark, root, build_metrics_row(spark, metrics).write.parquet, _VERSION_LABEL
    )
