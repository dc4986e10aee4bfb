"""Column expressions that parse IDs, names, numbers and dates from strings."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    floor,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    substring,
    trim,
    unix_seconds,
)

# Placeholders produced when a loader converts a missing value to a string.
NULL_TEXTS = ("None", "nan")


def _to_column(value: str | Column) -> Column:
    return col(value) if isinstance(value, str) else value


def to_sql_list(values: Iterable[str]) -> str:
    """Format string constants as a comma-separated list of SQL literals.

    Rules that span dozens of columns are written as SQL strings, which take one call to Spark
    where Column objects would need thousands.
    """
    return ", ".join(f"'{value}'" for value in values)


def matches_fully(text: str | Column, pattern: str) -> Column:
    """Check whether all of `text` matches `pattern`; false for null."""
    return coalesce(_to_column(text).rlike(rf"\A(?:{pattern})\z"), lit(False))


def regexp_extract_or_null(text: str | Column, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match of `pattern`; null if unmatched or empty."""
    return nullif(regexp_extract(text, pattern, group), lit(""))


def is_valid_record_id(record_id: str | Column = "record_id") -> Column:
    """Check that a record ID is not null, empty or one of the `NULL_TEXTS` placeholders."""
    return coalesce(~_to_column(record_id).isin("", *NULL_TEXTS), lit(False))


def normalize_name(name: str | Column) -> Column:
    """Trim and lowercase a make or model from the warehouse."""
    return lower(trim(name))


def parse_integer(text: str | Column) -> Column:
    """Parse an integer from a string like '110' or '110.0'; null if invalid."""
    return regexp_extract(text, r"\A([0-9]{1,9})(?:\.0)?\z", 1).try_cast("bigint")


def parse_measurement(text: str | Column) -> Column:
    """Parse an integer from e.g. '110.0', '2,150 cc', '1,040 kg' or '76,059 km', else null."""
    cleaned = replace(text, lit(","))
    return regexp_extract(cleaned, r"\A([0-9]{1,9})(?:\.0| km| cc| kg)?\z", 1).try_cast(
        "bigint"
    )


def parse_registration_date(text: str | Column) -> Column:
    """Parse a date like '1985-07-14' or '07/1985' (day defaults to 1); null if invalid."""
    iso = regexp_replace(text, r"\A([0-9]{2})/([0-9]{4})\z", "$2-$1-01")
    return regexp_extract(iso, r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z", 0).try_cast(
        "date"
    )


def format_utc_date(timestamp: str | Column) -> Column:
    """Format a timestamp's UTC date as yyyy-MM-dd, regardless of the session time zone."""
    epoch_days = floor(unix_seconds(timestamp) / 86_400).cast("int")
    return date_from_unix_date(epoch_days).cast("string")


def to_utc_midnight(date_str: str) -> Column:
    """Convert a yyyy-MM-dd date to a timestamp at midnight UTC."""
    return lit(f"{date_str}T00:00:00Z").cast("timestamp")


def extract_year_month(date: str | Column) -> Column:
    """Extract yyyy-MM from a yyyy-MM-dd date."""
    return substring(date, 1, 7)
