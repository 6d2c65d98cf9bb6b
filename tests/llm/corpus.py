"""Helpers for building small test corpora. All texts are synthetic."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Two  WORDS\n",
    "naïve café\u00a0au lait\u2003 ΣΟΦΟΣ İstanbul e\u0301 "
    "日本語のテキスト 🙂\x00\x1c\x85 end ",
    "it's 12,345.67 <|endoftext|> we'll\r\n\r\n  see<|startoftext|>",
]


def generate_random_text(seed: int, num_words: int, vocabulary: int = 5_000) -> str:
    """Generate ``num_words`` random lowercase words separated by spaces."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "taeinoshrl")
    return " ".join(
        str(rng.randrange(vocabulary)).translate(digits_to_letters)
        for _ in range(num_words)
    )


def documents(spark: SparkSession, texts: list, ids: list | None = None) -> DataFrame:
    """Create a three-partition DataFrame of ``doc_id`` and ``text``. IDs default to 0, 1, 2, ..."""
    ids = range(len(texts)) if ids is None else ids
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(3)


def add_placeholder_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns to ``df``, each set to the literal 'mine'."""
    return df.withColumns({name: lit("mine") for name in names})


def fetch_sorted_sql_rows(query: str, data_dir: str, table: str) -> list[tuple]:
    """Run a DuckDB query against one table in ``data_dir`` and return the sorted rows."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return sorted(connection.execute(query).fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
