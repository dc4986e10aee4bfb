"""Extract hit counts, pagination and ad cards from search pages."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    concat,
    lit,
    posexplode,
    replace,
    substring_index,
    transform,
    when,
)

from forecourt.functions.addresses import is_result_page
from forecourt.functions.fetches import is_readable, readable_html
from forecourt.functions.page_readers import SEARCH_PART_TYPES, read_search_page
from forecourt.functions.text import regexp_extract_or_null, matches_fully
from forecourt.operators.parsing import parse_html
from forecourt.settings import DEFAULT_SITE, SiteConfig

UNKNOWN_HITS = -1

_POWER_PATTERN = r"(?U)(?<!\d)(\d++)\s*kW\s*\((\d+)\s*hp\)"


def parse_search_pages(pages: DataFrame, *parts: str) -> DataFrame:
    """Replace `html` with the parsed `parts`: `header`, `page_labels`, `guids` or `cards`."""
    part_types = {part: SEARCH_PART_TYPES[part] for part in parts}
    return parse_html(pages, partial(read_search_page, parts=parts), part_types)


def extract_hit_counts(search_pages: DataFrame) -> DataFrame:
    """Parse `hits` from each probe's header, defaulting to `UNKNOWN_HITS` if it is unreadable."""
    probes = search_pages.filter(~is_result_page()).select(
        "fetch_id", "run_id", "url", readable_html().alias("html")
    )
    count_text = replace(substring_index("header", " ", 1), lit(","))
    hits = when(
        matches_fully(count_text, "[0-9]{1,9}"), count_text.try_cast("int")
    ).otherwise(UNKNOWN_HITS)
    return parse_search_pages(probes, "header").withColumn("hits", hits).drop("header")


def last_page(site: SiteConfig) -> Column:
    """Return the highest page number in `page_labels`, or `site.max_pages` for an unparsed page.

    Numbers that overflow an int are clamped to the maximum int, which pagination never reaches.
    """

    def parse_page_number(label: Column) -> Column:
        value = coalesce(label.try_cast("int"), lit(2**31 - 1))
        return when(matches_fully(label, "[0-9]+"), value)

    page_numbers = transform("page_labels", parse_page_number)
    max_page = coalesce(array_max(page_numbers), lit(1))
    return when(col("page_labels").isNull(), site.max_pages).otherwise(max_page)


def extract_cards(
    search_pages: DataFrame, site: SiteConfig = DEFAULT_SITE
) -> DataFrame:
    """Return one row per ad card on the readable pages. Supports batch and streaming input."""
    pages = search_pages.filter(is_readable()).select(
        "fetch_id", "run_id", "fetched_at", "html"
    )
    return explode_cards(parse_search_pages(pages, "cards"), site)


def explode_cards(pages: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Explode `cards` into rows with the page columns, `position`, `guid` and the card fields."""
    page_columns = [column for column in pages.columns if column != "cards"]
    return pages.select(
        *page_columns, posexplode("cards").alias("index", "card")
    ).select(
        *page_columns,
        (col("index") + 1).alias("position"),
        "card.guid",
        concat(lit(site.base_url), "card.href").alias("ad_url"),
        col("card.title").alias("ad_title"),
        col("card.make").alias("make_orig"),
        col("card.model").alias("model_orig"),
        "card.price",
        "card.mileage",
        regexp_extract_or_null("card.power", _POWER_PATTERN, 1).alias("kw"),
        regexp_extract_or_null("card.power", _POWER_PATTERN, 2).alias("hp"),
    )
