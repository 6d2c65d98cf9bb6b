"""DataFrame I/O and column helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, xxhash64

from lotledger.session import new_scratch_path
from lotledger.settings import settings

# ASCII whitespace: space and the five control characters from tab to carriage return.
WHITESPACE = r"\x20\x09-\x0D"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as compressed Parquet in shared scratch storage to survive executor loss.

    Unlike a checkpoint, the result supports column pruning. Spark deletes upstream shuffle files
    right after the write, so a chain of stored steps only needs shuffle space for one step.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    with settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def text_or_empty(column: str | Column) -> Column:
    """Cast to string, replacing NULL with an empty string and invalid UTF-8 with U+FFFD."""
    value = col(column) if isinstance(column, str) else column
    return make_valid_utf8(coalesce(value.cast("string"), lit("")))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, overwriting any column with the same name."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def row_key(id_col: str, text_col: str) -> tuple[Column, Column]:
    """Return a 128-bit composite key that distinguishes documents even with NULL or duplicate ids."""
    return xxhash64(id_col), xxhash64(text_or_empty(text_col))
