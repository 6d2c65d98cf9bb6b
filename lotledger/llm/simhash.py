"""Near-duplicate detection using SimHash and Gray-order hierarchical indexes.

Two fingerprints within Hamming distance d match exactly on at least one of any d + 1 disjoint bit
blocks. Distinct fingerprints are therefore grouped by each block, and oversized groups are split
recursively on their remaining bits. Each task indexes a bounded subset of the groups (see
``gray_index``) and emits one edge per fingerprint instead of all pairs. The connected components
of those edges are the duplicate groups.
"""

from itertools import repeat
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    coalesce,
    col,
    isnull,
    lit,
    lower,
    lpad,
    pmod,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from lotledger.llm.batches import batch_udf
from lotledger.llm.frames import read_table, row_key, store, text_or_empty
from lotledger.llm.gray_index import GrayIndex
from lotledger.operators.components import connected_components
from lotledger.operators.frames import union_all, ensure_min_partitions
from lotledger.operators.skew import lookup_join, get_shuffle_parallelism

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash: the bits that are set in over half of its shingle hashes.

    A-Z are lowercased, and each shingle (consecutive words joined by a space) is hashed with XXH64.
    A text with fewer than ``shingle_words`` words forms one shingle. A text that is NULL or has no
    words has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        blobs = texts.cast(pa.binary()).to_pylist()
        return pa.array(
            [_compute_fingerprint(blob, shingle_words) for blob in blobs], pa.int64()
        )

    return batch_udf(lambda: fingerprint_batch, pa.int64())(text_or_empty(text))


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each document's id, ``fingerprint`` and duplicate group (``component_id``).

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component
    is labelled with its smallest id. Texts without words share fingerprint 0 and thus a group.
    Duplicate rows are preserved, a NULL id labels a group only if it has no other id, and other
    columns are ignored. Texts are never truncated, and empty input produces empty output.
    """
    return _assign_duplicate_groups(
        docs, shingle_words, max_distance, id_col, text_col
    ).select(
        col("id").alias(id_col), "fingerprint", col("first.id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per :func:`find_near_duplicates` group.

    The row with the smallest id is kept, with NULL ids sorting last.
    """
    key_cols = ["id_hash", "text_hash"]
    grouped = _assign_duplicate_groups(
        docs, shingle_words, max_distance, id_col, text_col
    )
    is_canonical = "id <=> first.id AND text_hash = first.text_hash"
    canonical_keys = grouped.filter(is_canonical).select(*key_cols).distinct()
    keyed_rows = docs.select(*row_key(id_col, text_col), struct("*")).toDF(
        *key_cols, "row"
    )
    tiebreaker = xxhash64(col("row").cast("string"))
    # Spark also applies this limit before the shuffle, so duplicate rows do not cause skew.
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(tiebreaker))
    deduplicated = keyed_rows.withColumn("copy", row_number).filter("copy = 1")
    return deduplicated.join(canonical_keys, key_cols, "left_semi").select("row.*")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its duplicate group."""
    docs = ensure_min_partitions(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    hex_fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0")
    return find_near_duplicates(docs).withColumn("fingerprint", hex_fingerprint)


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, index_rows: int = 100_000
) -> DataFrame:
    """Return ``fingerprint`` edges giving the same components as all pairs within ``max_distance``.

    Each task indexes about ``index_rows`` fingerprints at a time.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63.")
    spark = fingerprints.sparkSession
    group_cols = ["fixed", "value"]
    pending = fingerprints.select("fingerprint").distinct().withColumn("fixed", lit(0))
    ready_dfs, total_rows = [], 0
    while True:
        pending = store(pending, "fingerprints")
        mask_counts = dict(pending.groupBy("fixed").count().collect())
        total_rows += sum(mask_counts.values()) * (max_distance + 1)
        exploded = _explode_free_blocks(pending, list(mask_counts), max_distance + 1)
        # A group with fewer free bits than blocks is tiny and cannot be split further.
        can_split = bit_count("fixed") < 64 - max_distance
        oversized = (
            exploded.groupBy(*group_cols)
            .count()
            .filter((col("count") > index_rows) & can_split)
        )
        if (
            sum(mask_counts.values()) <= index_rows
            or (oversized := store(oversized, "groups")).isEmpty()
        ):
            ready_dfs.append(exploded)
            break
        ready_dfs.append(lookup_join(exploded, oversized, group_cols, "left_anti"))
        pending = lookup_join(exploded, oversized, group_cols, "left_semi").select(
            "fingerprint", "fixed"
        )

    def build_edges(bucket: pa.Table) -> pa.Table:
        codes = bucket["fingerprint"].to_numpy().view(np.uint64)
        masks = bucket["fixed"].to_numpy().view(np.uint64)
        indexes = [GrayIndex(codes[masks == mask], mask) for mask in np.unique(masks)]
        edges = np.hstack(
            [[index.codes, index.clusters(max_distance)] for index in indexes]
        )
        return pa.table(list(edges[:, edges[0] != edges[1]].view(np.int64)), ["a", "b"])

    num_buckets = max(ceil(total_rows / index_rows), 2 * get_shuffle_parallelism(spark))
    bucketed = union_all(ready_dfs).withColumn(
        "bucket", pmod(xxhash64(*group_cols), num_buckets)
    )
    return (
        bucketed.drop("value")
        .groupBy("bucket")
        .applyInArrow(build_edges, "a long, b long")
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[start:] for start in range(shingle_size))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def _explode_free_blocks(df: DataFrame, masks: list[int], num_blocks: int) -> DataFrame:
    """Explode each row into one row per block of its free bits.

    The block is added to the ``fixed`` mask, and ``value`` holds the masked fingerprint.
    """
    mask_pairs = []
    for mask in masks:
        free_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
        mask_pairs += [
            (mask % 2**64, mask % 2**64 + sum(free_bits[n::num_blocks]))
            for n in range(num_blocks)
        ]
    columns = np.array(mask_pairs, np.uint64).reshape(-1, 2).view(np.int64).T
    mask_lookup = df.sparkSession.createDataFrame(
        pa.table(list(columns), ["fixed", "finer"])
    )
    return df.join(broadcast(mask_lookup), "fixed").selectExpr(
        "fingerprint", "finer AS fixed", "fingerprint & finer AS value"
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's id, key and fingerprint, along with its duplicate group.

    The ``first`` column holds the id and text hash of the group's canonical row.
    """
    fingerprint = simhash(col(text_col), shingle_words)
    fingerprints = docs.select(id_col, *row_key(id_col, text_col), fingerprint)
    fingerprints = store(
        fingerprints.toDF("id", "id_hash", "text_hash", "fingerprint"), "simhashes"
    )
    row_count = fingerprints.count()
    components = connected_components(link_fingerprints(fingerprints, max_distance))
    components = store(components.toDF("fingerprint", "component"), "components")
    labelled = lookup_join(fingerprints, components, ["fingerprint"], at_most=row_count)
    labelled = labelled.withColumn("component", coalesce("component", "fingerprint"))
    labelled = store(labelled, "members")
    canonical_row = F.min(
        struct(isnull("id").alias("unnamed"), "id", "text_hash")
    ).alias("first")
    # Materialize separately so that AQE can split a skewed group that is too small to be salted.
    canonical_df = store(labelled.groupBy("component").agg(canonical_row), "firsts")
    return lookup_join(
        labelled, canonical_df, ["component"], "inner", at_most=row_count
    )
