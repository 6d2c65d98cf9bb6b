"""Pack tokenized documents densely into training sequences, splitting only oversized documents.

The packing plan depends only on the length histogram (see ``patterns``). It has one slot per
piece, so the n-th piece of a given length is assigned to the n-th slot of that length.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from lotledger.llm.batches import batch_udf
from lotledger.llm.frames import read_table, store, text_or_empty
from lotledger.llm.patterns import Plan, plan_sequences
from lotledger.llm.tokenizer import (
    ID_BYTES,
    BatchTokenizer,
    broadcast_tokenizer,
    resolve_tokenizer_path,
)
from lotledger.operators.frames import ensure_min_partitions
from lotledger.operators.skew import get_shuffle_parallelism

CAPACITY = 2048
TOKENIZER = "byte_bpe_50k.json"
_BUCKETS_PER_TASK = 4


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = CAPACITY,
    eos_token_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents, append ``eos_token_id`` and split into pieces of at most ``capacity``.

    Only documents over ``capacity`` tokens are split, and only their first piece can be partial.
    Each row has the document id, ``piece`` (0-based), ``start``, ``length``, ``ids`` (little-endian
    32-bit integers) and ``ids_crc32``. NULL or empty text yields one piece containing only
    ``eos_token_id``. Duplicate rows yield duplicate pieces, other columns are ignored, and empty
    input yields an empty result.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    encode_udf = batch_udf(
        lambda: BatchTokenizer(tokenizer_broadcast.value).encode, pa.binary(), 2**21
    )
    ids = concat(
        encode_udf(text_or_empty(text_col)),
        lit(eos_token_id.to_bytes(ID_BYTES, "little")),
    )
    return (
        docs.select(col(id_col).alias("id"), ids.alias("ids"))
        .selectExpr("*", f"length(ids) DIV {ID_BYTES} - 1 AS last")
        .selectExpr("*", f"explode(sequence(0, int(last DIV {capacity}))) AS piece")
        .selectExpr("*", f"last % {capacity} + 1 + bigint(piece) * {capacity} AS stop")
        .selectExpr("*", f"greatest(stop - {capacity}, 0) AS start")
        .selectExpr(
            "id",
            "piece",
            "start",
            "stop - start AS length",
            f"substring(ids, start * {ID_BYTES} + 1, (stop - start) * {ID_BYTES}) AS ids",
        )
        .withColumn("ids_crc32", crc32("ids"))
        .withColumnRenamed("id", id_col)
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, length_col: str = "length"
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, filling sequences contiguously from 0.

    Sequence ids are 0-based. Every row, including duplicates, is assigned exactly once, and
    existing columns with those two names are overwritten. Pieces of equal length fill slots in
    stored order, and empty input yields an empty result. Raises ``ValueError`` if a length is NULL
    or not between 1 and ``capacity``.
    """
    spark = pieces.sparkSession
    length = col(length_col).cast("long").alias("length")
    stored_df = store(pieces.select(length, struct("*").alias("piece")), "pieces")
    histogram = _compute_length_histogram(stored_df, capacity)
    slots_df = broadcast(
        spark.createDataFrame(_build_slot_table(plan_sequences(histogram)))
    )
    join_condition = expr(
        "length = slot_length AND rank >= first_rank AND rank < next_rank"
    )
    sequence_id = expr("first_sequence + (rank - first_rank) DIV per_sequence")
    offset = expr("first_offset + (rank - first_rank) % per_sequence * length")
    packed_piece = (
        col("piece").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    ranked_df = _rank_within_length(stored_df, histogram)
    return (
        ranked_df.join(slots_df, join_condition)
        .select(packed_piece.alias("piece"))
        .select("piece.*")
    )


def assemble_sequences(packed_df: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Aggregate packed :func:`tokenize_and_split` rows into one training row per ``sequence_id``.

    Each row has the concatenated, unpadded ``ids`` and its ``pieces`` ordered by offset, so that
    attention can be masked between documents. Row size is bounded by the sequence capacity.
    """
    piece_struct = struct("offset", "length", id_col, "piece", "ids")
    grouped_df = packed_df.groupBy("sequence_id").agg(
        sort_array(collect_list(piece_struct)).alias("all")
    )
    return grouped_df.select(
        "sequence_id",
        aggregate("all.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias("ids"),
        transform("all", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each piece's sequence and offset."""
    docs = ensure_min_partitions(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return pack_pieces(
        tokenize_and_split(docs, resolve_tokenizer_path(TOKENIZER)).drop("ids")
    )


def _compute_length_histogram(stored_df: DataFrame, capacity: int) -> np.ndarray:
    length = when(col("length").between(1, capacity), col("length")).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for value, count in stored_df.groupBy(length).count().collect():
        histogram[value] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}.")
    return histogram


def _rank_within_length(stored_df: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Rank pieces from 0 within each length, salting frequent lengths into buckets to avoid skew.

    There are at most four buckets per task plus one per length, so their offsets can be broadcast.
    A row's bucket and order derive from its position in the stored table, which is stable on retry.
    """
    spark = stored_df.sparkSession
    rows_per_bucket = max(
        histogram.sum() / (_BUCKETS_PER_TASK * get_shuffle_parallelism(spark)), 1
    )
    bucket_counts = np.ceil(histogram / rows_per_bucket).astype(np.int64)
    bucket_counts = spark.createDataFrame(
        pa.table({"length": np.arange(len(bucket_counts)), "lanes": bucket_counts})
    )
    salted_df = (
        stored_df.select("*", "_metadata.file_name", "_metadata.row_index")
        .join(broadcast(bucket_counts), "length")
        .withColumn("lane", pmod(xxhash64("row_index"), "lanes"))
    )
    offset_window = Window.partitionBy("length").orderBy("lane")
    bucket_offset = (F.sum("count").over(offset_window) - col("count")).alias("ahead")
    offsets_df = (
        salted_df.groupBy("length", "lane")
        .count()
        .select("length", "lane", bucket_offset)
    )
    bucket_window = Window.partitionBy("length", "lane").orderBy(
        "row_index", "file_name"
    )
    return (
        salted_df.withColumn("place", row_number().over(bucket_window) - 1)
        .join(broadcast(offsets_df), ["length", "lane"])
        .selectExpr("length", "piece", "ahead + place AS rank")
    )


def _build_slot_table(plan: Plan) -> pa.Table:
    """Build one row per (pattern, length) with its rank range, first sequence and first offset."""
    col_names = "slot_length first_rank next_rank per_sequence first_sequence first_offset".split()
    rows, next_rank, first_sequence = [], Counter(), 0
    for pattern, repeats in plan:
        offset = 0
        for length, count in pattern.items():
            first_rank = next_rank[length]
            next_rank[length] += count * repeats
            rows.append(
                (length, first_rank, next_rank[length], count, first_sequence, offset)
            )
            offset += count * length
        first_sequence += repeats
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(col_names)).T), col_names
    )
