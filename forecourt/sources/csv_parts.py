"""Stream CSV files of any size into parts split on record boundaries, each with the header."""

import io
import re
from collections.abc import Iterator
from typing import TextIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from forecourt.functions.csv_text import RECORD
from forecourt.sources.outputs import filter_current_versions
from forecourt.sources.task_files import open_stream


def read_csv_files(
    spark: SparkSession, path: str, part_chars: int = 1 << 20
) -> DataFrame:
    """Recursively read CSV files at `path` in the `staged_files` format, one row per file part.

    `records_before` counts the file's records in earlier parts. For versioned outputs written by
    this library, only the current version is read. Quoted line breaks make files non-splittable,
    so each file is streamed by a single task.
    """
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True).selectExpr(
        "xxhash64(path) AS file_id",
        "modificationTime AS written_at",
        "path AS file_name",
    )

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_row in (
            batch.slice(i, 1) for batch in batches for i in range(len(batch))
        ):
            with open_stream(file_row["file_name"][0].as_py()) as stream:
                text_stream = io.TextIOWrapper(
                    stream, "utf-8", errors="replace", newline=""
                )
                for record_offset, part in _split_into_parts(text_stream, part_chars):
                    row_with_offset = file_row.append_column(
                        "records_before", pa.array([record_offset], "i4")
                    )
                    yield row_with_offset.append_column("csv_text", [part])

    schema = (
        f"{files_df.schema.toNullable().toDDL()}, records_before int, csv_text string"
    )
    return filter_current_versions(files_df, "file_name", path).mapInArrow(
        split_files, schema
    )


def _split_into_parts(
    text_stream: TextIO, part_chars: int
) -> Iterator[tuple[int, str]]:
    header = []
    remainder = ""
    n_records = 0
    chunk = True
    while chunk:
        chunk = text_stream.read(max(part_chars, len(remainder)))
        buffer = remainder + chunk
        matches = list(re.finditer(RECORD, buffer))
        remainder = buffer[matches.pop().start() :] if chunk and matches else ""
        records = header + [match[0] for match in matches]
        header = records[:1]
        if len(records) > 1:
            yield n_records, "\n".join(records)
            n_records += len(records) - 1
