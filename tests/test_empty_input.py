"""Test that every job handles empty input tables and returns its declared schema."""

import tomllib
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from forecourt.catalog import get_all_jobs
from forecourt.schema import RECORD_SCHEMA
from tests.support.folders import DataFolder

JOB_COLUMNS = tomllib.loads(Path(__file__).with_name("job_columns.toml").read_text())
FIXED_ROW_COUNTS = {
    "empty_column_audit": 60,
    "field_provenance": 56,
    "price_bands": 451,
}


@pytest.fixture(scope="module")
def nothing(tmp_path_factory):
    return DataFolder.holding(tmp_path_factory.mktemp("nothing"))


@pytest.mark.parametrize("name", get_all_jobs())
def test_job_on_empty_tables(spark, nothing, name):
    result = get_all_jobs()[name](spark, nothing)
    expected_schema = StructType.fromDDL(
        JOB_COLUMNS[name].replace("RECORD", RECORD_SCHEMA)
    )
    assert result.schema.simpleString() == expected_schema.simpleString()
    assert len(result.collect()) == FIXED_ROW_COUNTS.get(name, 0)
