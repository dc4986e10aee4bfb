"""Backfill nulls in stored records from their ads' logged detail pages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc, inline

from forecourt.functions.text import to_sql_list
from forecourt.operators.merge import merge_records_without_cards
from forecourt.operators.records import to_records
from forecourt.operators.skew import top_n_per_key, join_skewed, bloom_prefilter
from forecourt.schema import RECORD_COLUMNS
from forecourt.settings import SiteConfig

# Stored options use a different format from page options, so the two must not be mixed.
_FILLABLE_COLUMNS = [
    column for column in RECORD_COLUMNS if column not in ("record_id", "options")
]
_NAMES = f"array({to_sql_list(_FILLABLE_COLUMNS)})"
_VALUES = f"array({', '.join(_FILLABLE_COLUMNS)})"


def get_latest_page_values(
    detail_pages: DataFrame, known_ids: DataFrame, site: SiteConfig
) -> DataFrame:
    """Return the `fetch_id` and values (`offered`) of the latest valid page for each known id."""
    valid_pages = merge_records_without_cards(
        detail_pages, ["fetch_id", "fetched_at"], site
    ).filter("status = 'ok'")
    page_values = to_records(valid_pages, keep=["fetch_id", "fetched_at"]).selectExpr(
        "record_id", "fetch_id", "fetched_at", f"{_VALUES} AS offered"
    )
    newest_first = [desc("fetched_at"), desc("fetch_id")]
    latest = top_n_per_key(page_values, ["record_id"], newest_first).drop("fetched_at")
    return latest.join(known_ids, "record_id", "left_semi")


def backfill_nulls(records: DataFrame, updates: DataFrame) -> DataFrame:
    """Return all records matching `updates` with nulls filled, plus `fetch_id` and the `fills` applied."""
    fills_sql = f"""
        filter(
            transform({_VALUES}, (stored, n) -> struct(
                {_NAMES}[n] AS column_name, IF(stored IS NULL, offered[n], NULL) AS value
            )),
            fill -> fill.value IS NOT NULL
        )
    """
    filled = {
        name: f"coalesce({name}, offered[{i}]) AS {name}"
        for i, name in enumerate(_FILLABLE_COLUMNS)
    }
    return join_skewed(
        bloom_prefilter(records, updates, ["record_id"]), updates, ["record_id"]
    ).selectExpr(
        *[filled.get(name, name) for name in RECORD_COLUMNS],
        "fetch_id",
        f"{fills_sql} AS fills",
    )


def get_confirmed_fills(backfilled: DataFrame, records: DataFrame) -> DataFrame:
    """Return the fills now present in `records`: `value`, `fetch_id` and `n_rows` per id and column."""
    join_keys = ["record_id", "column_name", "value"]
    fill_counts = (
        backfilled.select("record_id", "fetch_id", inline("fills"))
        .groupBy(*join_keys, "fetch_id")
        .agg(count("*").alias("n_rows"))
    )
    candidate_records = bloom_prefilter(
        records, backfilled.filter("size(fills) > 0"), ["record_id"]
    )
    stored_values = candidate_records.unpivot(
        "record_id", _FILLABLE_COLUMNS, "column_name", "value"
    )
    return (
        bloom_prefilter(stored_values, fill_counts, join_keys)
        .distinct()
        .join(fill_counts, join_keys)
    )
