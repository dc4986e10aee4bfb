"""Merging an ad's document, card and sections into one record, and auditing that merge.

Each column takes the first usable value from the document, then the card, then the sections.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from forecourt.functions.addresses import is_result_page
from forecourt.functions.text import to_sql_list
from forecourt.operators.detail_pages import (
    parse_detail_pages,
    with_html,
    with_section_columns,
)
from forecourt.operators.links import (
    LINK_KEYS,
    get_first_card_per_link,
    with_last_fetch,
    with_parsed_page,
)
from forecourt.operators.records import with_run_columns
from forecourt.operators.search_pages import extract_cards
from forecourt.schema import (
    DOCUMENT_PATHS,
    EQUIPMENT_SECTION,
    RECORD_COLUMNS,
    RUN_COLUMNS,
)
from forecourt.settings import DEFAULT_SITE, SiteConfig

# Placeholder strings that sources use for a missing value.
_UNUSABLE_TEXTS = ("", "None", "null")

# Columns where false is a valid value. Elsewhere the site uses 0 and false to mean "missing".
_BOOLEAN_COLUMNS = ("vehicle_hadaccident", "vehicle_hasfullservicehistory")

_MERGED_COLUMNS = tuple(
    column for column in RECORD_COLUMNS if column not in RUN_COLUMNS
)
_MERGED_NAMES_SQL = f"array({to_sql_list(_MERGED_COLUMNS)})"
_FULL_PARSE_ARGS = list(DOCUMENT_PATHS), ["pairs"]


def join_cards_with_pages(
    search_pages: DataFrame, detail_pages: DataFrame, site: SiteConfig = DEFAULT_SITE
) -> DataFrame:
    """Join the first card to the parsed last fetch for each run and result-page link.

    Both sides carry flags for the columns they can populate. The flags are computed before the
    join, so `count_field_sources`, which needs only the flags, avoids shuffling the string values.
    """
    cards = extract_cards(search_pages.filter(is_result_page()), site).drop(
        "fetched_at"
    )
    links = get_first_card_per_link(cards, ["fetch_id", "position"])
    return with_detail_pages(_with_card_flags(links), detail_pages, _with_page_flags)


def with_detail_pages(
    links: DataFrame,
    detail_pages: DataFrame,
    page_transform: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Join each link to its last fetch in the run, parsing all fields required for the merge."""
    fetched_links = with_last_fetch(links, detail_pages)
    return with_parsed_page(
        fetched_links, detail_pages, *_FULL_PARSE_ARGS, page_transform
    )


def merge_records_without_cards(
    fetches: DataFrame, keep: Sequence[str], site: SiteConfig
) -> DataFrame:
    """Apply `merge_records` to each fetch without card data, using the fetched URL as `ad_url`."""
    pages = with_html(
        fetches,
        *keep,
        col("url").alias("ad_url"),
        col("fetched_at").alias("detail_fetched_at"),
    )
    return merge_records(parse_detail_pages(pages, *_FULL_PARSE_ARGS), keep, site)


def merge_records(
    pages: DataFrame,
    keep: Sequence[str],
    site: SiteConfig = DEFAULT_SITE,
    keep_zeros: bool = False,
) -> DataFrame:
    """Return the `keep` columns, the page's `status` and the 60 columns of the merged record.

    `pages` must be parsed and include `detail_fetched_at`; card columns are optional. With
    `keep_zeros`, a 0 or false in the document is treated as a valid value in every column.
    """
    sources = with_run_columns(
        _with_all_sources(pages, keep_zeros), "detail_fetched_at", site
    )
    # Use one expression per column, because Spark inlines it into any filter or join on the column.
    merge_exprs = {
        name: f"coalesce(from_document.{name}, from_card.{name}, from_section.{name}) AS {name}"
        for name in _MERGED_COLUMNS
    }
    return sources.selectExpr(
        *keep, "status", *[merge_exprs.get(name, name) for name in RECORD_COLUMNS]
    )


def count_field_sources(pages: DataFrame) -> DataFrame:
    """For each merged column, count the usable pages by the source that supplied the value."""
    if "on_card" not in pages.columns:
        pages = _with_card_flags(_with_page_flags(pages))
    card_flags = _array_sql(
        f"on_card.{name}" if name in pages.columns else "false"
        for name in _MERGED_COLUMNS
    )
    flags = f"""
        inline_outer(arrays_zip({_MERGED_NAMES_SQL}, in_document, {card_flags}, in_section, passed_over))
        AS (column_name, in_document, on_card, in_section, passed_over)
    """
    # Placeholder rows give every column an output row, even on empty input, and are not counted.
    all_columns = pages.sparkSession.sql(
        f"SELECT explode({_MERGED_NAMES_SQL}) AS column_name"
    )
    return (
        pages.filter("status = 'ok'")
        .selectExpr(flags)
        .unionByName(all_columns, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.expr("count_if(in_document) AS from_document"),
            F.expr("count_if(on_card AND NOT in_document) AS from_card"),
            F.expr(
                "count_if(in_section AND NOT (in_document OR on_card)) AS from_section"
            ),
            F.expr(
                "count_if(NOT (in_document OR on_card OR in_section)) AS n_unfilled"
            ),
            F.expr("count_if(passed_over) AS n_zero_or_false"),
        )
    )


def find_source_conflicts(pages: DataFrame) -> DataFrame:
    """Find the columns where the card and document values differ, for usable pages only."""
    pages = pages.withColumnRenamed("guid", "record_id")
    shared_columns = [name for name in pages.columns if name in _MERGED_COLUMNS]
    stack_args = ", ".join(
        f"'{name}', from_document.{name}, from_card.{name}" for name in shared_columns
    )
    unpivot_expr = f"stack({len(shared_columns)}, {stack_args}) AS (column_name, document_value, card_value)"
    return (
        _with_document_and_card(pages)
        .filter("status = 'ok'")
        .selectExpr(*LINK_KEYS, unpivot_expr)
        .filter("lower(document_value) != lower(card_value)")
    )


def _with_card_flags(cards: DataFrame) -> DataFrame:
    """Add an `on_card` struct that flags which card columns have a usable value."""
    names = [name for name in cards.columns if name in _MERGED_COLUMNS]
    flags = [
        f"({_is_usable_sql(f'string({name})')}) IS TRUE AS {name}" for name in names
    ]
    return cards.withColumn("on_card", F.expr(f"struct({', '.join(flags)})"))


def _with_page_flags(parsed: DataFrame) -> DataFrame:
    """Add `in_document`, `in_section` and `passed_over` arrays with one flag per merged column."""
    flags = {
        "in_document": [
            f"from_document.{name} IS NOT NULL" for name in _MERGED_COLUMNS
        ],
        "in_section": [f"from_section.{name} IS NOT NULL" for name in _MERGED_COLUMNS],
        "passed_over": [_is_skipped_sql(name) for name in _MERGED_COLUMNS],
    }
    arrays = [
        f"{_array_sql(flag_exprs)} AS {name}" for name, flag_exprs in flags.items()
    ]
    return _with_all_sources(parsed).selectExpr(*parsed.columns, *arrays)


def _with_all_sources(parsed: DataFrame, keep_zeros: bool = False) -> DataFrame:
    """Add a `from_<source>` struct per source, holding each column's usable value or null."""
    equipment = f"filter(pairs, pair -> pair.section = '{EQUIPMENT_SECTION}')"
    options = "to_json(map_from_arrays(equipment.label, equipment.value))"
    section_map = "map_from_arrays(section_columns.column_name, section_columns.value)"
    section_exprs = {
        name: f"labelled['{name}']" for name in _MERGED_COLUMNS if name != "record_id"
    }
    section_exprs["options"] = f"IF(size(equipment) > 0, {options}, NULL)"
    with_sections = (
        with_section_columns(parsed)
        .selectExpr("*", f"{equipment} AS equipment", f"{section_map} AS labelled")
        .withColumn("from_section", _usable_values_struct(section_exprs))
    )
    return _with_document_and_card(with_sections, keep_zeros)


def _with_document_and_card(parsed: DataFrame, keep_zeros: bool = False) -> DataFrame:
    document_exprs = {
        name: f"IF({'false' if keep_zeros else _is_skipped_sql(name)}, NULL, document.{name})"
        for name in DOCUMENT_PATHS
    }
    card_exprs = {name: f"CAST({name} AS string)" for name in parsed.columns}
    return parsed.withColumns(
        {
            "from_document": _usable_values_struct(document_exprs),
            "from_card": _usable_values_struct(card_exprs),
        }
    )


def _is_skipped_sql(column: str) -> str:
    return (
        "false"
        if column in _BOOLEAN_COLUMNS
        else f"array_contains(zero_or_false, '{column}')"
    )


def _is_usable_sql(expr: str) -> str:
    return f"{expr} NOT IN ({to_sql_list(_UNUSABLE_TEXTS)})"


def _array_sql(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def _usable_values_struct(exprs: Mapping[str, str]) -> Column:
    """Build a struct of all merged columns from SQL `exprs`, nulling missing or unusable values."""

    def build_field_sql(name: str) -> str:
        expr = exprs.get(name, "CAST(NULL AS string)")
        return f"IF({_is_usable_sql(expr)}, {expr}, NULL) AS {name}"

    return F.expr(f"struct({', '.join(map(build_field_sql, _MERGED_COLUMNS))})")
