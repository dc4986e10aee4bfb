"""Column expressions that build and parse search URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
    substring_index,
)

from forecourt.functions.text import regexp_extract_or_null
from forecourt.settings import SiteConfig

# Filters applied to every search: undamaged new and used cars from eight countries.
_FILTERS_BEFORE_YEARS = (
    "?atype=C&cy=D%2CA%2CB%2CE%2CF%2CI%2CL%2CNL&damaged_listing=exclude&desc=1"
)
_FILTERS_AFTER_YEARS = "&powertype=kw&pricefrom={price_floor}&sort=age&ustate=N%2CU"

_PAGE_SUFFIX = r"&page=[0-9]+\z"
_SEARCH_PATH = r"/lst/([^/]*)(?:/([^/]*))?(?:/bt_([^/]*))?\z"


def slugify(name: str) -> Column:
    """Convert a lowercase make or model to the site's URL slug."""
    return expr(f"replace(replace({name}, ' ', '-'), '/', '%2F')")


def build_search_url(site: SiteConfig) -> Column:
    """Build the search URL for each row.

    Reads `make_slug`, `model_slug`, `year_to` and the facets `year`, `body_type` and `gear`. A
    facet is null if the search is not split by it.
    """
    return concat(
        lit(f"{site.base_url}/lst/"),
        expr("make_slug || '/' || model_slug || coalesce('/bt_' || body_type, '')"),
        lit(_FILTERS_BEFORE_YEARS),
        expr(
            "coalesce('&fregfrom=' || year, '') || '&fregto=' || coalesce(year, year_to)"
        ),
        lit(_FILTERS_AFTER_YEARS.format(price_floor=site.price_floor)),
        expr("coalesce('&gear=' || gear, '')"),
    )


def parse_search_facets(url: str) -> list[Column]:
    """Extract the search facets from a URL without URL-decoding them. Missing facets are null."""
    path = regexp_replace(url, r"\?[^?]*\z", "")
    query = substring_index(url, "?", -1)

    def get_query_param(name: str) -> Column:
        return regexp_extract_or_null(query, f"(?:^|&){name}=([^&]*)")

    return [
        regexp_extract_or_null(path, _SEARCH_PATH, 1).alias("make_slug"),
        regexp_extract_or_null(path, _SEARCH_PATH, 2).alias("model_slug"),
        get_query_param("fregfrom").try_cast("int").alias("year_from"),
        get_query_param("fregto").try_cast("int").alias("year_to"),
        regexp_extract_or_null(path, _SEARCH_PATH, 3).alias("body_type"),
        get_query_param("gear").alias("gear"),
    ]


def is_result_page(url: str = "url") -> Column:
    """Check whether a URL requests a result page. Any other search fetch is a probe."""
    return col(url).rlike(_PAGE_SUFFIX)


def is_feed(site: SiteConfig, url: str = "url") -> Column:
    """Check whether a URL belongs to the feed of the latest ads across all makes."""
    return col(url).startswith(f"{site.base_url}/lst?")


def strip_page_param(url: str = "url") -> Column:
    """Remove the trailing page parameter from a result page URL to get its search URL."""
    return regexp_replace(url, _PAGE_SUFFIX, "")


def extract_page_number(url: str = "url") -> Column:
    """Extract the page number; null for values that pagination never requests, such as 0 or 01."""
    return regexp_extract(url, r"&page=([1-9][0-9]*)\z", 1).try_cast("int")
