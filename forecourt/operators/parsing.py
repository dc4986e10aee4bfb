"""Running an HTML parser over the fetch log in Arrow batches."""

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

import forecourt

# Serialise the parsers with the tasks so executors don't need this package installed.
cloudpickle.register_pickle_by_value(forecourt)

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20
# As Python objects, a page and its parsed fields use several times the raw page size in memory.
_MAX_PAGES_PER_BATCH = 256


def parse_html(
    pages: DataFrame, parser: Callable[[str], dict], field_types: Mapping[str, str]
) -> DataFrame:
    """Replace `html` with the fields extracted by `parser`, which are all null if `html` is null.

    Each page is parsed exactly once, regardless of downstream filters. The trade-off is that this
    step blocks predicate pushdown and column pruning, so filter and project `pages` beforehand.

    Workers hold only a few pages at a time, regardless of log size. To ensure this, Arrow batches
    are capped at 2 MB for the rest of the session, unless the limit is already lower.
    """
    _limit_arrow_batch_size(pages.sparkSession)
    parsed_schema = StructType.fromDDL(
        ", ".join(f"{name} {dtype}" for name, dtype in field_types.items())
    )
    schema = StructType(
        [field for field in pages.schema if field.name != "html"] + parsed_schema.fields
    )
    arrow_type = to_arrow_type(parsed_schema)
    column_names = schema.names

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            # Spark does not validate string encoding, and fetched pages may contain invalid UTF-8.
            rows = [
                None if page is None else parser(page.decode(errors="replace"))
                for page in batch["html"].cast(pa.large_binary()).to_pylist()
            ]
            try:
                fields = pa.array(rows, arrow_type)
            except UnicodeEncodeError:
                fields = pa.array(_replace_lone_surrogates(rows), arrow_type)
            yield pa.record_batch(
                batch.drop_columns("html").columns + fields.flatten(), column_names
            )

    return pages.mapInArrow(parse_batches, schema)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the batch size. Spark reads it at execution time, so it cannot be restored here."""
    parse_byte_size = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    )
    if parse_byte_size(spark.conf.get(_BATCH_SETTING)) > _BATCH_BYTES:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _MAX_PAGES_PER_BATCH):
            yield batch.slice(start, _MAX_PAGES_PER_BATCH)


def _replace_lone_surrogates(value):
    """Recursively replace lone surrogates, which JSON allows but UTF-8 does not, with U+FFFD."""
    if isinstance(value, str):
        return value.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
    if isinstance(value, dict):
        return {key: _replace_lone_surrogates(item) for key, item in value.items()}
    if isinstance(value, list | tuple):
        return type(value)(map(_replace_lone_surrogates, value))
    return value
