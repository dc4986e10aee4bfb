"""Parse the embedded JSON document and labelled sections of ad detail pages."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, inline_outer, max_by, struct

from forecourt.functions.fetches import readable_html
from forecourt.functions.page_readers import (
    DETAIL_PART_TYPES,
    get_document_types,
    read_detail_page,
)
from forecourt.operators.equipment import extract_equipment_entries
from forecourt.operators.parsing import parse_html
from forecourt.operators.skew import most_frequent
from forecourt.schema import EQUIPMENT_SECTION, RECORD_COLUMNS, SECTION_LABELS

_STATUS_SQL = """
    CASE WHEN script_state IS NULL THEN 'no_page'
         WHEN script_state != 'valid' THEN script_state
         WHEN has_string_id AND document['record_id'] NOT IN ('', 'None', 'null', 'nan') THEN 'ok'
         ELSE 'no_key' END
"""

# A label that matches a column name maps to that column, except for `record_id` and `options`.
_LABEL_COLUMNS = SECTION_LABELS | {
    column: column
    for column in RECORD_COLUMNS
    if column not in ("record_id", "options")
}


def parse_detail_pages(
    pages: DataFrame, columns: Sequence[str] = (), parts: Sequence[str] = ()
) -> DataFrame:
    """Replace `html` with the parsed `parts` (`pairs`, `shapes`) and a `document` struct of `columns`.

    If `columns` includes `record_id`, also add `status`: 'ok', or the reason the page is invalid.
    """
    types = {part: DETAIL_PART_TYPES[part] for part in parts}
    types |= get_document_types(columns) if columns else {}
    parsed = parse_html(
        pages, partial(read_detail_page, columns=columns, parts=parts), types
    )
    return (
        parsed.withColumn("status", expr(_STATUS_SQL))
        if "record_id" in columns
        else parsed
    )


def with_html(detail_pages: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` from the fetch log, plus `html`, which is null for unreadable fetches."""
    return detail_pages.select(*columns, readable_html().alias("html"))


def get_page_statuses(detail_pages: DataFrame) -> DataFrame:
    """Return each fetch's `status`, ad id, and whether the document's raw data block is missing."""
    return parse_detail_pages(
        with_html(detail_pages, "fetch_id", "url"), ["record_id"]
    ).selectExpr(
        "fetch_id",
        "url",
        "status",
        "IF(status = 'ok', document['record_id'], NULL) AS record_id",
        "IF(script_state = 'valid', NOT has_raw_data, NULL) AS raw_data_missing",
    )


def extract_document_texts(
    detail_pages: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Extract the unfiltered document values of `columns` as strings for each fetch with valid JSON."""
    return (
        parse_detail_pages(with_html(detail_pages, "fetch_id"), columns)
        .filter("script_state = 'valid'")
        .selectExpr("fetch_id", *[f"document.{column}" for column in columns])
    )


def profile_document_schema(detail_pages: DataFrame) -> DataFrame:
    """Return each document path and JSON type with its fetch count and first and last seen times."""
    return (
        parse_detail_pages(with_html(detail_pages, "fetched_at"), parts=["shapes"])
        .select("fetched_at", inline("shapes"))
        .groupBy("path", "json_type")
        .agg(
            count("*").alias("n_fetches"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


def extract_ad_features(detail_pages: DataFrame) -> DataFrame:
    """Extract the `category` and `feature` of each equipment entry in an ad's latest document."""
    pages = with_html(detail_pages, "fetched_at", "fetch_id")
    latest_options = (
        parse_detail_pages(pages, ["record_id", "options"])
        .filter("status = 'ok'")
        .groupBy(col("document.record_id").alias("record_id"))
        .agg(
            max_by("document.options", struct("fetched_at", "fetch_id")).alias(
                "options"
            )
        )
    )
    return (
        extract_equipment_entries(latest_options)
        .filter("origin = 'document' AND entry != ''")
        .selectExpr("record_id", "category", "entry AS feature")
    )


def extract_labelled_pairs(detail_pages: DataFrame, *columns: str) -> DataFrame:
    """Return one row per fetch, section and distinct label, with the fetch's `columns`."""
    parsed = parse_detail_pages(with_html(detail_pages, *columns), parts=["pairs"])
    return parsed.select(*columns, inline("pairs"))


def extract_labelled_columns(detail_pages: DataFrame) -> DataFrame:
    """Return the last matching label-value pair for each fetch and record column in its sections."""
    parsed = parse_detail_pages(with_html(detail_pages, "fetch_id"), parts=["pairs"])
    # An outer explode stops Spark from re-evaluating the array to check whether it is empty.
    fields = with_section_columns(parsed).select(
        "fetch_id", inline_outer("section_columns")
    )
    return fields.filter("column_name IS NOT NULL")


def with_section_columns(parsed: DataFrame) -> DataFrame:
    """Add `section_columns`: for each record column, the last entry in `pairs` that maps to it."""
    map_entries_sql = ", ".join(
        f"'{label}', '{column}'" for label, column in _LABEL_COLUMNS.items()
    )
    reversed_pairs_sql = f"""
        reverse(filter(
            transform(pairs, pair -> struct(
                map({map_entries_sql})[pair.label] AS column_name,
                pair.value AS value, pair.label AS label, pair.section AS section
            )),
            pair -> pair.column_name IS NOT NULL AND pair.section != '{EQUIPMENT_SECTION}'
        ))
    """
    deduped_pairs_sql = "transform(array_distinct(_names), name -> _pairs[array_position(_names, name) - 1])"
    return (
        parsed.selectExpr("*", f"{reversed_pairs_sql} AS _pairs")
        .selectExpr("*", "_pairs.column_name AS _names")
        .selectExpr(*parsed.columns, f"{deduped_pairs_sql} AS section_columns")
    )


def find_unmapped_labels(detail_pages: DataFrame) -> DataFrame:
    """Return the section labels that map to no record column, with statistics on their values."""
    is_known_label = col("label").isin(*SECTION_LABELS, *RECORD_COLUMNS)
    value_stats = (
        extract_labelled_pairs(detail_pages, "fetched_at")
        .filter((col("section") != EQUIPMENT_SECTION) & ~is_known_label)
        .groupBy("section", "label", "value")
        .agg(
            count("*").alias("n_fetches"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    return value_stats.groupBy("section", "label").agg(
        F.sum("n_fetches").alias("n_fetches"),
        count("*").alias("n_values"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        most_frequent("value", "n_fetches").alias("top_value"),
    )
