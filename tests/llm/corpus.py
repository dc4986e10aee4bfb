"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

# Column names that the operators use internally and that may collide with input columns.
CONFLICTING_COLUMNS = """
    key row node size words score label rule kept rate copies unit group digest head payload
    component removed n_words n_lines host line col
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "É\xa0ü 𝔘𝔘 ÀB\u2028c",
    "\n\nx\n\n",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, n_words: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n_words)]


def apply_random_edits(
    rng: random.Random, words: list[str], n_edits: int, vocab_size: int = 5000
) -> list[str]:
    """Return a copy of `words` with random insertions, deletions and substitutions."""
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        n_removed, n_added = rng.choice([(0, 1), (1, 0), (1, 1)])
        words[position : position + n_removed] = random_words(rng, n_added, vocab_size)
    return words


def documents(spark, rows, schema: str = "doc_id bigint, text string") -> DataFrame:
    """Create a multi-partition DataFrame from `rows`, with extra columns to expose name collisions."""
    df = spark.createDataFrame(list(rows), schema)
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def to_multiset(rows) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def write_table(out_dir, table: str, reference_dir: str, rows: list[dict]) -> None:
    """Write `rows` as Parquet, using the schema of `table` in `reference_dir`."""
    schema = pq.read_schema(f"{reference_dir}/{table}.parquet")
    pq.write_table(pa.Table.from_pylist(rows, schema), f"{out_dir}/{table}.parquet")
