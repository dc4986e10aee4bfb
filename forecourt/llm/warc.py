"""Build WARC records (ISO 28500) as DataFrame rows, and read and write standard `.warc.gz` files.

A records DataFrame has three columns. `record_no` is the sort key. `head` holds the raw bytes before
the payload: the WARC header and, for HTTP messages, the HTTP header. `payload` is the rest of the
content block. Serialized records end with two CRLFs.
"""

import gzip
import io
import re
from collections.abc import Iterator
from itertools import chain, count, islice
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    get,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha2,
    spark_partition_id,
    substring,
    substring_index,
    when,
)

from forecourt.llm.expressions import null_to_empty
from forecourt.llm.frames import broadcast_if_small, stored
from forecourt.operators.skew import join_skewed
from forecourt.sources.task_files import attempt_file_name, create_file, open_file

RECORD_END = b"\r\n\r\n"

# Standard profile URI for a revisit record whose payload is identical to an earlier record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def build_warc_records(
    pages: DataFrame,
    captured_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 100,
) -> DataFrame:
    """Build one WARC record per row of `pages`, numbered by `page_id`, with `html` as the payload.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the lowest `page_id` gets
    the response record and the rest get revisit records. A null `html` or `url` is treated as empty.
    Line breaks in `url` are percent-encoded. Duplicate rows produce duplicate records, a page with
    a null id is always a response, and other columns are ignored.
    """
    payloads = pages.select(
        col("page_id").cast("long"),
        "url",
        null_to_empty("html").cast("binary").alias("payload"),
    ).withColumn("digest", sha2("payload", 256))
    originals = stored(
        payloads.filter(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.max("page_id").alias("last"))
        .filter("original < last")
        .drop("last")
    )
    joined = join_skewed(
        payloads, broadcast_if_small(originals, originals.count()), ["digest"], "left"
    )
    is_revisit = coalesce(col("original") < col("page_id"), lit(False))
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": length("payload"),
        },
    )
    record_payload = when(is_revisit, lit(b"")).otherwise(col("payload"))
    target_uri = regexp_replace(
        regexp_replace(null_to_empty("url"), "\r", "%0D"), "\n", "%0A"
    )
    warc_header = _build_header(
        "WARC/1.1",
        {
            "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": _build_record_id("page_id"),
            "WARC-Date": lit(captured_at),
            "WARC-Target-URI": target_uri,
            "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
            "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
            "WARC-Refers-To": when(is_revisit, _build_record_id("original")),
            "Content-Type": lit("application/http; msgtype=response"),
            "Content-Length": octet_length(http_header) + length(record_payload),
        },
    )
    return joined.select(
        col("page_id").alias("record_no"),
        concat(warc_header, http_header).cast("binary").alias("head"),
        record_payload.alias("payload"),
    )


def extract_header_field(name: str) -> Column:
    """Return the value of a WARC header field, or null if it is missing."""
    header = substring_index(col("head").cast("string"), "\r\n\r\n", 1)
    pattern = rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r\n]*)"
    return get(regexp_extract_all(header, lit(pattern), 1), 0)


def extract_page_id(record_id: Column) -> Column:
    """Extract the page id from a record id generated by `build_warc_records`."""
    return regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("long")


def serialize_record() -> Column:
    """Serialize a record to its bytes in a WARC file."""
    return concat("head", coalesce("payload", lit(b"")), lit(RECORD_END))


def write_warc_files(records: DataFrame, folder: str) -> DataFrame:
    """Write a `.warc.gz` file per partition, with one gzip member per record.

    Returns a manifest with `file_no`, `path` and `n_records` per file, also written to
    `folder/_manifest`. Files not listed in the manifest are orphans from failed tasks.
    """

    def write_file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        name, n_records = attempt_file_name("warc.gz"), 0
        with create_file(folder, name) as file:
            for batch in chain([first_batch], batches):
                for record in batch["record"]:
                    file.write(gzip.compress(record.as_py(), compresslevel=6, mtime=0))
                n_records += len(batch)
        yield pa.record_batch({"path": [f"{folder}/{name}"], "n_records": [n_records]})

    serialized = records.filter("head IS NOT NULL").select(
        serialize_record().alias("record")
    )
    files = serialized.mapInArrow(write_file, "path string, n_records bigint")
    manifest = files.select(spark_partition_id().alias("file_no"), "*")
    manifest.write.parquet(f"{folder}/_manifest")
    return records.sparkSession.read.schema(manifest.schema).parquet(
        f"{folder}/_manifest"
    )


def read_warc_files(files: DataFrame) -> DataFrame:
    """Stream records from the plain or gzipped WARC file at each `path`, using one task per file.

    Records are numbered by `file_no`, then by position in the file. A truncated or non-WARC file
    fails the job.
    """

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            folder, _, name = entry["path"].rpartition("/")
            with open_file(folder, name) as file:
                stream = (gzip.open if name.endswith(".gz") else io.BufferedReader)(
                    file
                )
                numbered_records = zip(
                    count(entry["file_no"] << 32), _split_records(stream)
                )
                while chunk := list(islice(numbered_records, 64)):
                    record_numbers, records = zip(*chunk)
                    columns = [record_numbers, *zip(*records)]
                    yield pa.record_batch(columns, ["record_no", "head", "payload"])

    valid_files = files.select("file_no", "path").dropna()
    partitioned_files = valid_files.repartitionByRange(
        max(valid_files.count(), 1), "file_no"
    )
    return partitioned_files.mapInArrow(
        read_files, "record_no bigint, head binary, payload binary"
    )


def _build_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Build a header block, omitting fields with null values."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n"))


def _build_record_id(page_id_column: str) -> Column:
    return format_string("<urn:page:%s:%s>", page_id_column, substring("digest", 1, 16))


def _split_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    while header := stream.readline():
        if not header.startswith(b"WARC/"):
            raise ValueError(f"a WARC record cannot start with {header[:20]!r}")
        while not header.endswith(RECORD_END) and (line := stream.readline()):
            header += line
        length_match = re.search(rb"(?i)\r\nContent-Length:[ \t]*(\d+)", header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not length_match or stream.read(len(RECORD_END)) != RECORD_END:
            raise ValueError("a WARC record does not have the length that it states")
        if re.search(rb"(?i)\r\nContent-Type:[ \t]*application/http", header):
            http_header, blank_line, block = block.partition(RECORD_END)
            header += http_header + blank_line
        yield header, block
