"""Column expressions that classify a row of the fetch log."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when


def is_readable() -> Column:
    """Check whether the fetch returned HTTP 200 with a non-empty body. Never null."""
    return expr("coalesce(http_status = 200 AND html != '', false)")


def is_blocked() -> Column:
    """Check whether the crawler was blocked or rate-limited (HTTP 403 or 429). Never null."""
    return expr("coalesce(http_status IN (403, 429), false)")


def readable_html() -> Column:
    """Return the fetched HTML, or null for error pages and empty responses."""
    return when(is_readable(), col("html"))
