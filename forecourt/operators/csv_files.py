"""Parse and validate CSV files written by other runs: staged records and overflow reports.

Each input row holds either a whole file, or the header and one chunk of a file. For a chunk,
`records_before` is the number of records in the preceding chunks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    count_distinct,
    expr,
    get,
    isnull,
    lit,
    posexplode_outer,
    rank,
    size,
    when,
)

from forecourt.functions.addresses import build_search_url
from forecourt.functions.csv_text import (
    parse_csv_fields,
    split_csv_records,
    ends_inside_quotes,
)
from forecourt.functions.text import NULL_TEXTS, matches_fully, to_sql_list
from forecourt.schema import OVERFLOW_COLUMNS, RECORD_COLUMNS
from forecourt.settings import DEFAULT_SITE, SiteConfig

RECORD_POSITION_COLUMNS = ["file_id", "written_at", "record_no"]


def parse_staged_csv_records(files: DataFrame) -> DataFrame:
    """Return each staged record's position, validation error (`flaw`) if any, and the 60 columns.

    Columns are matched by each file's own header. Invalid records keep their raw text in `csv_record`.
    """
    records = _number_data_records(_map_columns_by_header(files, RECORD_COLUMNS))
    rejected_text_sql = "nvl2(flaw, csv_record, NULL) AS csv_record"
    return records.selectExpr(
        *RECORD_POSITION_COLUMNS,
        "file_name",
        "flaw",
        rejected_text_sql,
        *RECORD_COLUMNS,
    )


def keep_earliest_file_records(records: DataFrame) -> DataFrame:
    """For each id, keep all of its records from the earliest file that contains it."""
    # Spark pushes the rank limit down to each task, so records from later files are not shuffled.
    arrival_window = Window.partitionBy("record_id").orderBy("written_at", "file_id")
    return (
        records.withColumn("_rank", rank().over(arrival_window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def validate_csv_files(files: DataFrame) -> DataFrame:
    """Check each staged file's header against the record schema and count valid and invalid records."""
    expected_sql = f"array({to_sql_list(RECORD_COLUMNS)})"
    header_state_sql = f"""
        CASE WHEN header IS NULL THEN 'empty'
             WHEN header = {expected_sql} THEN 'exact'
             WHEN sort_array(header) = sort_array({expected_sql}) THEN 'reordered'
             ELSE 'different' END
    """
    file_stats = (
        _map_columns_by_header(files, ["record_id"])
        .selectExpr(
            "file_id",
            "IF(record_no = 0, header, NULL) AS header",
            "IF(record_no > 0, coalesce(flaw, 'sound'), NULL) AS verdict",
            "IF(record_no > 0 AND flaw IS NULL, record_id, NULL) AS sound_id",
        )
        .groupBy("file_id")
        .agg(
            expr("max(header) AS header"),
            expr("count(verdict) AS n_records"),
            expr("count_if(verdict = 'no_key') AS n_no_key"),
            expr("count(sound_id) AS n_sound"),
            expr("count(DISTINCT sound_id) AS n_good"),
        )
    )
    extra_columns_sql = (
        f"filter(header, name -> NOT array_contains({expected_sql}, name))"
    )
    return file_stats.selectExpr(
        "file_id",
        f"{header_state_sql} AS header_state",
        f"coalesce(array_size(array_except({expected_sql}, header)), 0) AS n_missing_columns",
        f"coalesce(array_size({extra_columns_sql}), 0) AS n_extra_columns",
        "n_records",
        "n_records - n_no_key - n_sound AS n_malformed",
        "n_no_key",
        "n_sound - n_good AS n_repeated",
        "n_good",
    )


def parse_overflow_records(files: DataFrame) -> DataFrame:
    """Parse each overflow report record into its five positional fields and an `is_valid` flag."""
    fields = col("fields")
    is_valid = (
        (size(fields) == len(OVERFLOW_COLUMNS))
        & ~array_contains(fields, "")
        & matches_fully(get(fields, OVERFLOW_COLUMNS.index("year")), "[0-9]{4}")
    )
    return _number_data_records(_explode_records(_with_records(files))).select(
        *RECORD_POSITION_COLUMNS,
        "csv_record",
        is_valid.alias("is_valid"),
        *[get(fields, i).alias(column) for i, column in enumerate(OVERFLOW_COLUMNS)],
    )


def get_searches_to_replay(
    records: DataFrame, site: SiteConfig = DEFAULT_SITE
) -> DataFrame:
    """Return the distinct searches in the valid rows of `parse_overflow_records`, with their URLs."""
    return (
        records.filter("is_valid")
        .groupBy(*OVERFLOW_COLUMNS)
        .agg(
            count_distinct("file_id").alias("n_files"),
            F.max("written_at").alias("last_reported"),
            count("*").alias("n_records"),
        )
        .selectExpr("*", "make AS make_slug", "model AS model_slug", "year AS year_to")
        .withColumn("url", build_search_url(site))
        .select(*OVERFLOW_COLUMNS, "url", "n_files", "last_reported", "n_records")
        .withColumn("year", col("year").cast("int"))
    )


def _number_data_records(records: DataFrame) -> DataFrame:
    """Drop header rows and number the remaining records consecutively across a file's chunks."""
    offset = col("records_before") if "records_before" in records.columns else lit(0)
    return records.filter("record_no > 0").withColumn(
        "record_no", col("record_no") + offset
    )


def _with_records(files: DataFrame) -> DataFrame:
    return files.withColumn("records", split_csv_records("csv_text")).drop("csv_text")


def _explode_records(files: DataFrame) -> DataFrame:
    """Explode to one row per record. The header is record 0; an empty file yields one unnumbered row."""
    return (
        files.select("*", posexplode_outer("records").alias("record_no", "csv_record"))
        .drop("records")
        .withColumn("fields", parse_csv_fields("csv_record"))
    )


def _map_columns_by_header(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each record's validation error (`flaw`) and `columns`, with missing values as null."""
    indices_sql = f"transform(array({to_sql_list(columns)}), name -> int(array_position(header, name)) - 1)"
    files_with_header = (
        _with_records(files)
        .withColumn("header", parse_csv_fields("get(records, 0)"))
        .selectExpr(
            "*", f"{indices_sql} AS places", "size(records) - 1 AS last_record_no"
        )
    )
    value_sql = f"IF(get(fields, place) IN ('', {to_sql_list(NULL_TEXTS)}), NULL, get(fields, place))"
    is_last = col("record_no") == col("last_record_no")
    validation_error = (
        when(is_last & ends_inside_quotes("csv_record"), "cut_off")
        .when(size("fields") != size("header"), "field_count")
        .when(isnull("record_id"), "no_key")
    )
    return (
        _explode_records(files_with_header)
        .selectExpr("*", f"transform(places, place -> {value_sql}) AS texts")
        .selectExpr(
            "*", *[f"texts[{i}] AS {column}" for i, column in enumerate(columns)]
        )
        .withColumn("flaw", validation_error)
    )
