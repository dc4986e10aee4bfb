"""A merge-on-read Parquet table that supports upserts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, expr, rank
from pyspark.sql.types import StructType

from forecourt.operators.skew import bloom_prefilter
from forecourt.session import empty_table
from forecourt.sources import storage

_MERGED_LABEL_PREFIX = "merges-"


@dataclass(frozen=True)
class KeyedTable:
    """A table in which an upsert replaces all existing rows with matching keys.

    An upsert writes only the incoming rows. Every `compact_after` commits of one generation are
    compacted into one commit of the next, so write amplification is logarithmic.
    """

    spark: SparkSession
    root: str
    schema: str | StructType
    keys: tuple[str, ...]
    compact_after: int = 32

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Return the latest rows for each key.

        `near` is an optional DataFrame of lookup values for a subset of the key columns. If given,
        a Bloom filter drops most other keys before any shuffle, so lookup cost scales with the
        number of requested keys rather than the table size.
        """
        return self._newest([path for path, _ in self._live_folders()], near)

    def upsert(self, df: DataFrame) -> None:
        """Upsert `df` atomically and compact if needed. The operation is idempotent."""
        storage.commit_next(self.spark, self.root, df.write.parquet)
        while True:
            commit_paths, generations = zip(
                *self._live_folders()[-self.compact_after :]
            )
            if (
                len(commit_paths) < max(self.compact_after, 2)
                or len(set(generations)) > 1
            ):
                return
            write_compacted = self._newest(commit_paths).write.parquet
            storage.commit_next(
                self.spark,
                self.root,
                write_compacted,
                f"{_MERGED_LABEL_PREFIX}{len(commit_paths)}",
            )

    def _newest(
        self, commit_paths: list[str], near: DataFrame | None = None
    ) -> DataFrame:
        if not commit_paths:
            return empty_table(self.spark, self.schema)
        df = self.spark.read.schema(self.schema).parquet(*commit_paths)
        df = df.withColumn("_folder", expr("split_part(_metadata.file_path, '/', -2)"))
        if near is not None:
            df = bloom_prefilter(df, near, near.columns)
        if len(commit_paths) > 1:
            latest_first_window = Window.partitionBy(*self.keys).orderBy(
                desc("_folder")
            )
            df = df.withColumn("_age", rank().over(latest_first_window)).filter(
                "_age = 1"
            )
        return df.drop("_folder", "_age")

    def _live_folders(self) -> list[tuple[str, int]]:
        """Return (path, generation) for each commit not superseded by compaction, oldest first."""
        active_commits = []
        for path in storage.commits(self.spark, self.root):
            label = storage.get_commit_label(path)
            n_merged = (
                int(label.removeprefix(_MERGED_LABEL_PREFIX))
                if label.startswith(_MERGED_LABEL_PREFIX)
                else 0
            )
            generation = max(
                (active_commits.pop()[1] + 1 for _ in range(n_merged)), default=0
            )
            active_commits.append((path, generation))
        return active_commits
