"""BPE encoding and decoding, with cached token ids for chunks shared across documents.

1. Split texts into chunks with a rolling hash, and count the chunk hashes across the corpus.
2. Encode repeated chunks once and broadcast their ids. If they exceed the byte budget, the most
   frequent take priority and the rest are encoded once per batch.
3. Concatenate the chunk ids of each text and repair them at chunk boundaries.

Only hashes and the selected chunks are shuffled, never full texts or their ids.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    inline,
    lit,
    min_by,
    sha2,
    size,
    substring,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from lotledger.llm.batches import batch_udf, split_bytes, flatten_bytes
from lotledger.llm.budget import build_budget_filter
from lotledger.llm.chunks import find_chunk_bounds, repair_chunk_boundaries
from lotledger.llm.frames import read_table, store, text_or_empty, with_struct_fields
from lotledger.llm.tokenizer import (
    BatchTokenizer,
    broadcast_tokenizer,
    blobs_to_id_lists,
    resolve_tokenizer_path,
)
from lotledger.operators.frames import ensure_min_partitions

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_ROUND_TRIP_TYPE = pa.struct([("token_ids", _TOKEN_IDS_TYPE), ("decoded", pa.string())])
_CHUNK_TYPE = pa.struct(
    [("hash", pa.int64()), ("start", pa.int32()), ("size", pa.int32())]
)
# Minimum budget cost per shared chunk, so the budget limits chunk count as well as total bytes.
_MIN_CHUNK_BYTES = 128


def encode(
    docs_df: DataFrame,
    tokenizer_path: str,
    text_col: str = "text",
    chunk_bytes: int = 512,
    shared_bytes: int = 8 * 2**20,
    round_trip: bool = False,
) -> DataFrame:
    """Add ``token_ids`` matching the ``tokenizers`` library's output for each full text.

    No special tokens, truncation or padding are applied. ``round_trip`` also adds the ``decoded``
    text in the same pass. ``chunk_bytes`` is the mean chunk size, and ``shared_bytes`` limits the
    total text size of the broadcast chunks; neither affects the result.

    NULL or empty text produces no ids. All rows are preserved, including duplicates, and existing
    columns with an output column's name are overwritten. Empty input produces empty output.
    """
    tokenizer_bc = broadcast_tokenizer(docs_df.sparkSession, tokenizer_path)
    texts_df = docs_df.select(text_or_empty(text_col).alias("text"))
    cache_bc = _encode_shared_chunks(texts_df, tokenizer_bc, chunk_bytes, shared_bytes)

    def init_task() -> Callable[[pa.Array], pa.Array]:
        tokenizer = BatchTokenizer(tokenizer_bc.value)

        def encode_batch(batch: pa.Array) -> pa.Array:
            data, bounds = flatten_bytes(batch)
            chunk_bounds = find_chunk_bounds(data, bounds, chunk_bytes)
            chunk_ids = _encode_chunks(
                tokenizer, split_bytes(data, chunk_bounds), cache_bc.value
            )
            ids = blobs_to_id_lists(
                repair_chunk_boundaries(
                    tokenizer, data, bounds, chunk_bounds, chunk_ids
                )
            )
            fields = [ids, tokenizer.decode(ids)] if round_trip else [ids]
            return pa.StructArray.from_arrays(fields, type=return_type)

        return encode_batch

    return_type = (
        _ROUND_TRIP_TYPE
        if round_trip
        else pa.struct([_ROUND_TRIP_TYPE.field("token_ids")])
    )
    return with_struct_fields(
        docs_df, batch_udf(init_task, return_type)(text_or_empty(text_col))
    )


def decode(df: DataFrame, tokenizer_path: str, ids_col: str = "token_ids") -> DataFrame:
    """Add the ``decoded`` text for each list of token ids, including special tokens.

    A NULL list decodes to an empty string. NULL or unknown ids are skipped.
    """
    tokenizer_bc = broadcast_tokenizer(df.sparkSession, tokenizer_path)
    decode_udf = batch_udf(
        lambda: BatchTokenizer(tokenizer_bc.value).decode, pa.string()
    )
    return df.withColumn("decoded", decode_udf(coalesce(ids_col, array())))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs_df = ensure_min_partitions(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    encoded_df = encode(
        docs_df, resolve_tokenizer_path("word_bpe_49k.json"), round_trip=True
    )
    decimal_ids = concat_ws(" ", col("token_ids").cast("array<string>"))
    return encoded_df.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(decimal_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _encode_shared_chunks(
    texts_df: DataFrame, tokenizer_bc: Broadcast, chunk_bytes: int, budget: int
) -> Broadcast:
    """Broadcast (hash, chunk, ids) for the most repeated chunks within ``budget``, in hash order."""
    spark = texts_df.sparkSession
    source_hash = xxhash64("text").alias("source")
    repeated_df = store(
        texts_df.select(
            source_hash, _split_into_chunks(col("text"), chunk_bytes).alias("chunks")
        )
        .select("source", inline("chunks"))
        .groupBy("hash", "size")
        .agg(
            count("*").alias("copies"),
            F.min("source").alias("source"),
            min_by("start", "source").alias("start"),
        )
        .filter("copies > 1"),
        "chunks",
    )
    cost = greatest("size", lit(_MIN_CHUNK_BYTES))
    within_budget, _ = build_budget_filter(repeated_df, "copies", "hash", cost, budget)
    encode_udf = batch_udf(
        lambda: BatchTokenizer(tokenizer_bc.value).encode, pa.binary()
    )
    chunk = substring(col("text").cast("binary"), col("start") + 1, col("size"))
    encoded_df = (
        texts_df.select(source_hash, "text")
        .join(broadcast(repeated_df.filter(within_budget)), "source")
        .select("hash", chunk.alias("chunk"))
        .distinct()
        .withColumn("ids", encode_udf("chunk"))
    )
    return spark.sparkContext.broadcast(
        encoded_df.toArrow().sort_by("hash").combine_chunks()
    )


def _split_into_chunks(text: Column, chunk_bytes: int) -> Column:
    def chunk_batch(batch: pa.Array) -> pa.Array:
        data, bounds = flatten_bytes(batch)
        chunk_bounds = find_chunk_bounds(data, bounds, chunk_bytes)
        list_offsets = np.searchsorted(chunk_bounds, bounds).astype(np.int32)
        starts = chunk_bounds[:-1] - np.repeat(bounds[:-1], np.diff(list_offsets))
        hashes = _hash_chunks(split_bytes(data, chunk_bounds))
        fields = [
            hashes,
            starts.astype(np.int32),
            np.diff(chunk_bounds).astype(np.int32),
        ]
        return pa.ListArray.from_arrays(
            list_offsets, pa.StructArray.from_arrays(fields, type=_CHUNK_TYPE)
        )

    return batch_udf(lambda: chunk_batch, pa.list_(_CHUNK_TYPE))(text)


def _hash_chunks(chunks: pa.Array) -> np.ndarray:
    blobs = chunks.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, blobs), np.uint64, len(blobs)).view(
        np.int64
    )


def _encode_chunks(
    tokenizer: BatchTokenizer, chunks: pa.Array, cache: pa.Table
) -> pa.Array:
    """Return each chunk's ids, using ``cache`` for exact byte matches and encoding misses once."""
    dict_encoded = chunks.dictionary_encode()
    distinct = dict_encoded.dictionary
    if not cache.num_rows:
        return tokenizer.encode(distinct).take(dict_encoded.indices)
    positions = np.searchsorted(cache["hash"].to_numpy(), _hash_chunks(distinct))
    candidates = cache.take(np.minimum(positions, cache.num_rows - 1))
    is_cached = pc.equal(candidates["chunk"].cast(distinct.type), distinct).to_numpy()
    cached_ids = (
        candidates["ids"].filter(is_cached).cast(pa.large_binary()).combine_chunks()
    )
    ids = pa.concat_arrays([tokenizer.encode(distinct.filter(~is_cached)), cached_ids])
    return ids.take(np.argsort(np.argsort(is_cached, kind="stable"))).take(
        dict_encoded.indices
    )
