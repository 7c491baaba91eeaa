"""Builders for small corpora and pure-Python reference results. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Ünï çödé 😀 中文\x00 end",
    "a\r\nb\x0bc\x0cd e",
]
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = """id hash fingerprint row rows count leads component overlap overlap_key overlap_known found deduplicated
deduplicated_row verdict score digest size toxic n_tokens cluster group place curve tie shard slot run part message
block filter links""".split()


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Build a DataFrame with at most three partitions from tuples and a DDL schema."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    ).coalesce(3)


def make_documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Build a documents DataFrame from `texts`, with sequential IDs from 0 unless `ids` is given."""
    id_text_pairs = zip(ids, texts) if ids is not None else enumerate(texts)
    return table(
        spark,
        [
            (i, text, "en", f"s{(i or 0) % 7}", len(text or ""))
            for i, text in id_text_pairs
        ],
        DOCUMENTS_SCHEMA,
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with those that the operators create."""
    return df.withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def random_text(rng: random.Random, num_words: int, vocabulary: int = 5000) -> str:
    """Generate `num_words` random words, separated by spaces."""
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def read_rows(folder: str | Path, table_name: str) -> list[dict]:
    """Read a table from a corpus directory as a list of dicts."""
    return pq.read_table(Path(folder) / f"{table_name}.parquet").to_pylist()


def run_sql(statement: str, **tables: DataFrame) -> pa.Table:
    """Run a DuckDB statement against the given tables."""
    with duckdb.connect(config={"memory_limit": "4GB"}) as conn:
        for table_name, df in tables.items():
            conn.register(table_name, df.toArrow())
        return conn.sql(statement).to_arrow_table()


def write_corpus(folder: Path, **tables: DataFrame) -> str:
    """Write each table as a Parquet file in a corpus directory."""
    for table_name, df in tables.items():
        pq.write_table(df.toArrow(), folder / f"{table_name}.parquet")
    return str(folder)


def compute_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}
