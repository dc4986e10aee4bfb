"""Conforming rows to the warehouse record schema and flagging known ads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import ArrayType, BooleanType, DataType, MapType, StructType

from forecourt.functions.text import NULL_TEXTS, to_sql_list, format_utc_date
from forecourt.operators.skew import join_skewed
from forecourt.schema import RECORD_COLUMNS, RUN_COLUMNS
from forecourt.settings import SiteConfig


def to_records(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the `keep` columns, followed by the 60 record columns as strings in schema order.

    Missing columns are null and unknown ones are dropped. Booleans become 'True' or 'False', nested
    values become JSON, whole numbers have no '.0', and NaN, 'None' and 'nan' become null.
    """
    dtypes = {field.name.lower(): field.dataType for field in df.schema}
    string_exprs = [
        f"{_to_string_sql(column, dtypes.get(column))} AS {column}"
        for column in RECORD_COLUMNS
    ]
    return df.selectExpr(*keep, *string_exprs)


def with_run_columns(df: DataFrame, scraped_at: str, site: SiteConfig) -> DataFrame:
    """Add the crawl metadata columns: the UTC date of `scraped_at`, source and units."""
    constants = map(lit, [site.source, site.currency, site.mileage_unit])
    return df.withColumns(
        dict(zip(RUN_COLUMNS, [format_utc_date(scraped_at), *constants]))
    )


def known_ids(records: DataFrame) -> DataFrame:
    """Return the distinct non-null IDs in `records`."""
    return records.select("record_id").filter("record_id IS NOT NULL").distinct()


def flag_known(df: DataFrame, ids: DataFrame, key: str = "record_id") -> DataFrame:
    """Add `is_known`: whether `key` is in `ids`, which must be distinct. Null keys never match."""
    lookup = ids.selectExpr(f"record_id AS {key}", "true AS is_known")
    return join_skewed(df, lookup, [key], "left").fillna(False, "is_known")


def _to_string_sql(column: str, dtype: DataType | None) -> str:
    if dtype is None:
        return "CAST(NULL AS string)"
    if isinstance(dtype, BooleanType):
        return f"CASE {column} WHEN true THEN 'True' WHEN false THEN 'False' END"
    if isinstance(dtype, ArrayType | MapType | StructType):
        return f"to_json({column})"
    string_expr = f"CAST({column} AS string)"
    if dtype.typeName() in ("float", "double"):
        integer_expr = (
            f"IF({column} = rint({column}), try_cast({column} AS decimal(38)), NULL)"
        )
        return f"IF(isnan({column}), NULL, coalesce(string({integer_expr}), {string_expr}))"
    return f"IF({string_expr} IN ({to_sql_list(NULL_TEXTS)}), NULL, {string_expr})"
