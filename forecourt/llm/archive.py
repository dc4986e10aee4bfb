"""A content-addressed archive of WARC records, stored as two Parquet tables in one directory.

`payloads` stores deduplicated payloads, keyed by SHA-256 digest. `heads` stores each record's raw
header bytes and payload digest. Joining the two reconstructs the records byte for byte.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    length,
    lit,
    raise_error,
    right,
    sha2,
    unhex,
    when,
)

from forecourt.llm.warc import extract_header_field
from forecourt.operators.skew import join_skewed

_SCHEMAS = {
    "payloads": "digest binary, content binary",
    "heads": "record_no bigint, head binary, digest binary, by_reference boolean",
}


@dataclass(frozen=True)
class ContentArchive:
    """A write-once archive at `path`, readable only after the write completes."""

    spark: SparkSession
    path: str

    def write(self, records: DataFrame) -> None:
        """Write records to the archive, failing on a payload hash collision.

        Duplicate records are preserved. Null payloads are stored as empty bytes, a null `head` or
        `record_no` stays null, and other columns are ignored.
        """
        content = coalesce("payload", lit(b""))
        df = records.select("record_no", "head", content.alias("content"))
        # Deduplicate on the content as well as the digest so that collisions can be detected.
        self._write(
            "payloads",
            df.select(_content_digest().alias("digest"), "content").distinct(),
        )
        if (
            not self._read("payloads")
            .groupBy("digest")
            .count()
            .filter("count > 1")
            .isEmpty()
        ):
            raise ValueError("two different payloads have the same SHA-256 digest")

        header_digest = extract_header_field("WARC-Payload-Digest")
        by_reference = coalesce(
            (length("content") == 0)
            & (extract_header_field("WARC-Type") == "revisit")
            & header_digest.rlike("^sha256:[0-9a-fA-F]{64}$"),
            lit(False),
        )
        digest = when(by_reference, unhex(right(header_digest, lit(64)))).otherwise(
            _content_digest()
        )
        headers = df.withColumns({"digest": digest, "by_reference": by_reference})
        self._write("heads", headers.drop("content"))

    def read(self) -> DataFrame:
        """Return the original records with their resolved payloads in `content`.

        Revisit records are resolved by SHA-256 digest, or to null if the referenced payload is not
        archived. Any other missing payload, or a digest mismatch, fails the job.
        """
        verified_content = when(_content_digest() == col("digest"), col("content"))
        verified_payloads = self._read("payloads").withColumn(
            "content",
            coalesce(
                verified_content, _raise_payload_error("does not match its digest")
            ),
        )
        required_content = coalesce("content", _raise_payload_error("is missing"))
        payload = when(col("by_reference"), lit(b"")).otherwise(required_content)
        joined = join_skewed(self._read("heads"), verified_payloads, ["digest"], "left")
        return joined.select("record_no", "head", payload.alias("payload"), "content")

    def _write(self, table: str, df: DataFrame) -> None:
        df.write.parquet(f"{self.path}/{table}", compression="zstd")

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.schema(_SCHEMAS[table]).parquet(f"{self.path}/{table}")


def _content_digest() -> Column:
    return unhex(sha2("content", 256))


def _raise_payload_error(reason: str) -> Column:
    return raise_error(format_string(f"payload %s {reason}", F.hex("digest")))
