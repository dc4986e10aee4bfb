"""Write and read Parquet test data folders without Spark."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from forecourt.schema import TABLE_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


class DataFolder(str):
    """Path to a folder of Parquet tables."""

    @classmethod
    def holding(cls, path: Path, **tables: list[dict]) -> "DataFolder":
        folder = cls(path)
        for table in TABLE_SCHEMAS:
            folder.deliver(table, tables.get(table, []))
        return folder

    def deliver(self, table: str, rows: list[dict]) -> None:
        """Append rows to a table as one Parquet file. Missing columns are written as null."""
        fields = (field.split() for field in TABLE_SCHEMAS[table].split(","))
        schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
        table_dir = Path(self, f"{table}.parquet")
        table_dir.mkdir(exist_ok=True)
        file_name = f"part-{len(list(table_dir.iterdir())):03}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, schema), table_dir / file_name)

    def rows(self, table: str) -> list[dict]:
        return pq.read_table(f"{self}/{table}.parquet").to_pylist()

    def query(self, sql: str) -> list[dict]:
        with duckdb.connect() as connection:
            for table in TABLE_SCHEMAS:
                connection.register(table, pq.read_table(f"{self}/{table}.parquet"))
            return connection.sql(sql).to_arrow_table().to_pylist()
