"""The warehouse: an append-only Parquet table with 60 string columns."""

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from forecourt.operators.records import to_records, known_ids
from forecourt.operators.skew import bloom_prefilter
from forecourt.schema import RECORD_COLUMNS, RECORD_SCHEMA
from forecourt.session import empty_table
from forecourt.sources import storage
from forecourt.sources.keyed_table import KeyedTable


@dataclass(frozen=True)
class Warehouse:
    """A table of all Parquet files under `root`. Each append atomically commits one directory."""

    spark: SparkSession
    root: str

    @classmethod
    def copy_of(cls, listings: DataFrame, root: str) -> "Warehouse":
        """Return the warehouse at `root`, seeded with an exact copy of `listings` on first use."""
        warehouse = cls(listings.sparkSession, root)
        if (
            not storage.commits(warehouse.spark, root)
            and warehouse._appended().isEmpty()
        ):
            records = listings.selectExpr(*RECORD_COLUMNS)
            storage.commit_next(warehouse.spark, root, records.write.parquet, "copy")
        return warehouse

    @property
    def corrections(self) -> KeyedTable:
        """Overrides applied by `record_id` on read, since appended records are never rewritten."""
        return KeyedTable(
            self.spark, f"{self.root}/_corrections", RECORD_SCHEMA, ("record_id",)
        )

    def read(self) -> DataFrame:
        """Read all records with corrections. A missing table is empty; other errors propagate."""
        records = self._appended()
        if not storage.exists(self.spark, self.corrections.root):
            return records
        corrected = self.corrections.read()
        unchanged = records.join(corrected, "record_id", "left_anti")
        return unchanged.select(*RECORD_COLUMNS).unionByName(corrected)

    def known_ids(self, near: DataFrame | None = None) -> DataFrame:
        """Return the distinct record IDs, Bloom-filtered by the IDs in `near` if given."""
        records = self._appended()
        return known_ids(
            records if near is None else bloom_prefilter(records, near, ["record_id"])
        )

    def appended_by(self, load_name: str) -> DataFrame:
        """Return the records appended by all runs of `load_name`, without later corrections."""
        commit_paths = storage.commits(self.spark, self.root)
        labels = (load_name, f"{load_name}-part")
        return self.read_commits(
            [path for path in commit_paths if storage.get_commit_label(path) in labels]
        )

    def unfinished(self, load_name: str) -> DataFrame:
        """Return the records committed by a run of `load_name` that has no final commit yet."""
        partial_commits = []
        for path in storage.commits(self.spark, self.root):
            if storage.get_commit_label(path) == load_name:
                partial_commits.clear()
            elif storage.get_commit_label(path) == f"{load_name}-part":
                partial_commits.append(path)
        return self.read_commits(partial_commits)

    def append(self, df: DataFrame, load_name: str, more_to_come: bool = False) -> str:
        """Atomically append `df` as records and return the path of the new commit.

        A multi-part load sets `more_to_come` on every commit except the last.
        """
        label = f"{load_name}-part" if more_to_come else load_name
        return storage.commit_next(
            self.spark, self.root, to_records(df).write.parquet, label
        )

    def read_commits(self, commit_paths: list[str]) -> DataFrame:
        """Read the records written by the given commits."""
        if not commit_paths:
            return empty_table(self.spark, RECORD_SCHEMA)
        return self.spark.read.schema(RECORD_SCHEMA).parquet(*commit_paths)

    def _appended(self) -> DataFrame:
        reader = self.spark.read.option("recursiveFileLookup", True)
        if not storage.exists(self.spark, self.root):
            return empty_table(self.spark, RECORD_SCHEMA)
        try:
            stored_columns = reader.parquet(self.root).columns
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return empty_table(self.spark, RECORD_SCHEMA)
        # With the explicit schema, an unrelated table would read as a warehouse with all-null IDs.
        if "record_id" not in stored_columns:
            raise ValueError(
                f"the table at {self.root} is no warehouse: it has no record_id"
            )
        return reader.schema(RECORD_SCHEMA).parquet(self.root)
