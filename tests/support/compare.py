"""Order-insensitive comparison of a DataFrame with expected rows."""

from collections import Counter
from collections.abc import Iterable
from datetime import datetime

import pytest
from pyspark.sql import DataFrame


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_rows_equal(df: DataFrame, expected: Iterable[dict]) -> None:
    """Assert that `df` equals `expected` as a multiset, ignoring extra columns in `expected`."""
    columns = df.columns
    double_columns = [name for name, dtype in df.dtypes if dtype == "double"]
    exact_columns = [name for name in columns if name not in double_columns]

    def get_row_key(row: dict) -> tuple:
        values = (row[name] for name in exact_columns)
        return tuple(
            value.timestamp() if isinstance(value, datetime) else value
            for value in values
        )

    def get_doubles(rows: list[dict]) -> list[float | None]:
        sorted_rows = sorted(rows, key=lambda row: repr(get_row_key(row)))
        return [row[name] for row in sorted_rows for name in double_columns]

    actual, expected = collect_rows(df), list(expected)
    actual_keys = Counter(map(get_row_key, actual))
    expected_keys = Counter(map(get_row_key, expected))
    extra, missing = (
        sorted(rows, key=repr)[:3]
        for rows in (actual_keys - expected_keys, expected_keys - actual_keys)
    )
    assert not (
        extra or missing
    ), f"columns {exact_columns}\nsurplus {extra}\nmissing {missing}"
    if double_columns:
        expected_doubles = [
            None if n is None else pytest.approx(n, rel=1e-9)
            for n in get_doubles(expected)
        ]
        assert get_doubles(actual) == expected_doubles
