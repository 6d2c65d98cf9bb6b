"""Helpers for building small test inputs and comparing results as multisets of rows."""

import json
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotledger.providers import PROVIDERS
from lotledger.schema import (
    MESSAGE_SCHEMA,
    OFFSET_SCHEMA,
    RECORD_COLUMNS,
    RECORD_SCHEMA,
    REVIEW_SCHEMA,
)
from lotledger.sources.dataset import OFFSETS, REVIEWS, STAGING, TARGET, TOPIC

START = datetime(2024, 10, 1, tzinfo=UTC)

SCHEMAS = {
    TOPIC: MESSAGE_SCHEMA,
    TARGET: RECORD_SCHEMA,
    STAGING: RECORD_SCHEMA,
    REVIEWS: REVIEW_SCHEMA,
    OFFSETS: OFFSET_SCHEMA,
    **{provider.dump_table: provider.dump_schema for provider in PROVIDERS},
}

# A fictional lot at a fictional auction house.
_DEFAULT_LOT = {
    "artfacts_artist_id": "1",
    "lot": "7",
    "sale_date": "2021-03-05",
    "auction_sale_organization": "Alder & Finch",
    "auction_sale_title": "Spring Sale",
}


def record(**overrides) -> dict:
    """Build a stored mutualart record for the default lot, with optional column overrides."""
    return {
        **dict.fromkeys(RECORD_COLUMNS, "null"),
        "record_source": "mutualart",
        **_DEFAULT_LOT,
        **overrides,
    }


def payload(source: str = "mutualart", **values) -> dict:
    """Build a provider payload for the default lot. Overrides are keyed by record column name."""
    [provider] = [provider for provider in PROVIDERS if provider.name == source]
    values = {**_DEFAULT_LOT, "sale_date": "05 Mar 2021", **values}
    return {"record_source": source} | {
        field: values.get(name) for name, field in provider.fields.items()
    }


# Synthetic JSON injection attempts that embed a valid payload among other JSON fragments.
JSON_INJECTION_PAYLOADS = [
    template % json.dumps(payload())
    for template in (
        '],"values":[%s',
        '%s,{"end of payload":""}]} junk',
        '%s,{"frame mark":""}]} junk',
        '{}],"values":[{"frame mark":""},%s',
    )
]


def make_message(
    msg_id: int, value, key="artist-1", partition=0, offset=None, **delay
) -> dict:
    """Build a topic row timestamped ``delay`` after START. ``value`` is a dict, str, bytes or None."""
    value = json.dumps(value) if isinstance(value, dict) else value
    return {
        "msg_id": msg_id,
        "msg_key": key.encode() if isinstance(key, str) else key,
        "msg_value": value.encode() if isinstance(value, str) else value,
        "msg_partition": partition,
        "msg_offset": msg_id if offset is None else offset,
        "msg_time": START + timedelta(**delay),
    }


def to_arrow_table(rows, schema: StructType) -> pa.Table:
    """Convert dict or tuple rows to an Arrow table with the given schema."""
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def frame(spark, rows, schema: StructType | str = RECORD_SCHEMA) -> DataFrame:
    """Create a DataFrame from dict or tuple rows."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def write_messages(folder: Path, messages: list[dict]) -> str:
    """Append one Parquet file of messages to an archived topic and return the topic's path."""
    folder.mkdir(exist_ok=True)
    filename = f"{len(list(folder.iterdir())):04}.parquet"
    pq.write_table(to_arrow_table(messages, MESSAGE_SCHEMA), folder / filename)
    return str(folder)


def write_tables(folder: Path, **rows_by_table) -> str:
    """Write all input tables to ``folder`` and return its path. Omitted tables are written empty."""
    for table_name, schema in SCHEMAS.items():
        arrow_table = to_arrow_table(rows_by_table.get(table_name, []), schema)
        pq.write_table(arrow_table, folder / f"{table_name}.parquet")
    return str(folder)


def evaluate_column_function(spark, column_fn, texts) -> list:
    """Apply a column function to each input string and collect the results."""
    df = frame(spark, [(text,) for text in texts], "text string")
    return [row[0] for row in df.select(column_fn(df.text)).collect()]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(sql).to_arrow_table()


def to_multiset(rows) -> Counter:
    """Convert a DataFrame, an Arrow table, or dict or tuple rows to a multiset of tuples."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return Counter(_to_hashable(row) for row in rows)


def _to_hashable(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return tuple(map(_to_hashable, value))
    return float(f"{value:.12g}") if isinstance(value, float) else value


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")
