"""Tests that writes are atomic and that read failures are never treated as an empty table."""

from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from forecourt.schema import RECORD_COLUMNS
from forecourt.sources import outputs
from forecourt.sources.keyed_table import KeyedTable
from forecourt.sources.warehouse import Warehouse
from tests.support.compare import assert_rows_equal


def rows_that_fail_midway(spark):
    return spark.range(0, 8, 1, 8).select(
        expr("IF(id < 7, string(id), raise_error('lost')) AS record_id")
    )


def test_missing_warehouse_returns_no_ids(spark, out):
    ids_df = Warehouse(spark, out).known_ids()
    assert ids_df.dtypes == [("record_id", "string")]
    assert ids_df.isEmpty()


def test_corrupt_warehouse_raises(spark, tmp_path):
    (tmp_path / "part-0.parquet").write_text("deliberately not Parquet")
    with pytest.raises(Exception, match="(?i)parquet"):
        Warehouse(spark, str(tmp_path)).known_ids().collect()


def test_warehouse_rejects_table_without_record_id(spark, awkward):
    with pytest.raises(ValueError, match="no record_id"):
        Warehouse(spark, f"{awkward}/taxonomy.parquet").known_ids()


def test_failed_append_commits_no_rows(spark, out):
    warehouse = Warehouse(spark, out)
    with pytest.raises(Exception, match="lost"):
        warehouse.append(rows_that_fail_midway(spark), "trial")
    assert warehouse.read().isEmpty()
    warehouse.append(spark.sql("SELECT 'a' AS record_id"), "trial")
    assert_rows_equal(warehouse.known_ids(), [{"record_id": "a"}])


def test_append_casts_rows_to_string_schema(spark, out):
    input_df = spark.sql("""
        SELECT 5 AS price, 'a' AS Record_ID, false AS seller_isDealer, map('k', 1) AS options,
               double('NaN') AS kw, 'None' AS engine, 'nan' AS gears, 'null' AS region, 1 AS unknown
        """)
    stored_df = spark.read.parquet(Warehouse(spark, out).append(input_df, "trial"))
    assert stored_df.dtypes == [(column, "string") for column in RECORD_COLUMNS]
    expected_values = {
        "price": "5",
        "record_id": "a",
        "seller_isdealer": "False",
        "options": '{"k":1}',
        "region": "null",
    }
    assert_rows_equal(stored_df, [dict.fromkeys(RECORD_COLUMNS) | expected_values])


def test_failed_overwrite_preserves_previous_version_and_unrelated_files(spark, out):
    outputs.overwrite_table(spark.sql("SELECT 'old' AS record_id"), out)
    unrelated_file = Path(out, "notes.txt")
    unrelated_file.write_text("not ours")
    with pytest.raises(Exception, match="lost"):
        outputs.overwrite_table(rows_that_fail_midway(spark), out)
    assert_rows_equal(outputs.read_current_table(spark, out), [{"record_id": "old"}])
    outputs.overwrite_table(spark.sql("SELECT 'new' AS record_id"), out)
    assert_rows_equal(outputs.read_current_table(spark, out), [{"record_id": "new"}])
    assert unrelated_file.exists()


def test_upsert_replaces_all_rows_for_matching_keys_across_compactions(spark, out):
    table = KeyedTable(spark, out, "key bigint, value int", ("key",), compact_after=2)
    expected = []
    for value, keys in enumerate([[1, 1, 2], [1], [3, 3], [2, 3], [4], []]):
        rows = [{"key": key, "value": value} for key in keys]
        table.upsert(spark.createDataFrame(rows, table.schema))
        expected = [row for row in expected if row["key"] not in keys] + rows
        assert_rows_equal(table.read(), expected)
