"""Check SimHash fingerprints, the Gray code index and clustering against brute-force references."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from lotledger.llm import simhash
from lotledger.llm.gray_index import GrayIndex, gray_rank
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    add_placeholder_columns,
)


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def close_pairs(hashes: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    within_distance = np.triu(
        np.bitwise_count(hashes[:, None] ^ hashes) <= max_distance, 1
    )
    return list(map(tuple, np.argwhere(within_distance).tolist()))


def label_connected_components(
    num_nodes: int, edges: list[tuple[int, int]]
) -> list[int]:
    labels = list(range(num_nodes))
    while pending_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def generate_random_walk_hashes(count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    hashes = rng.integers(2**64, size=20, dtype=np.uint64).tolist()
    while len(hashes) < count:
        bits_to_flip = rng.choice(64, rng.integers(1, 6), replace=False).tolist()
        hashes.append(
            hashes[rng.integers(len(hashes))] ^ sum(1 << bit for bit in bits_to_flip)
        )
    return np.unique(np.array(hashes[:count], np.uint64))


def test_gray_rank_inverts_gray_code():
    ranks = np.array([0, 1, 2, 77, 2**63, 2**64 - 1], np.uint64)
    assert gray_rank(ranks ^ ranks >> 1).tolist() == ranks.tolist()


@pytest.mark.parametrize(
    ("count", "distance"), [(0, 3), (1, 3), (2, 63), (1500, 3), (1500, 12)]
)
def test_index_pairs_and_clusters_match_brute_force(count, distance):
    index = GrayIndex(generate_random_walk_hashes(count))
    batches = index.close_pairs(distance)
    expected = close_pairs(index.codes, distance)
    assert (
        sorted(pair for a, b in batches for pair in zip(a.tolist(), b.tolist()))
        == expected
    )
    labels = label_connected_components(len(index.codes), expected)
    assert index.clusters(distance).tolist() == index.codes[labels].tolist()


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    hashes = generate_random_walk_hashes(900)
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": hashes.view(np.int64)})
    )
    index_by_hash = {value: n for n, value in enumerate(hashes.view(np.int64).tolist())}
    pairs = simhash.link_fingerprints(fingerprints_df, 3, index_rows=12).collect()
    edges = [(index_by_hash[a], index_by_hash[b]) for a, b in pairs]
    expected = label_connected_components(len(hashes), close_pairs(hashes, 3))
    assert label_connected_components(len(hashes), edges) == expected


def test_fingerprints_match_reference_for_edge_case_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, generate_random_text(0, 70_000), "a b c " * 30_000]
    rows = sorted(simhash.find_near_duplicates(documents(spark, texts)).collect())
    assert [row.fingerprint % 2**64 for row in rows] == list(
        map(plain_fingerprint, texts)
    )
    assert [row.component_id for row in rows] == [0, 0, 0, 3, 4, 5, 6, 7, 8]


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    long_text = generate_random_text(0, 5000)
    short_a = generate_random_text(1, 50)
    short_b = generate_random_text(2, 50)
    rows = [
        (9, long_text),
        (4, long_text + " more"),
        (None, long_text.upper()),
        (5, short_a),
        (5, short_a),
    ]
    rows += [(5, short_b), (None, "alone"), (None, "alone"), (7, None), (8, "")]
    docs_df = documents(
        spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
    )
    docs_df = add_placeholder_columns(docs_df, "fingerprint", "copy", "row", "id_hash")
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        (4, long_text + " more"),
        (5, short_a),
        (5, short_b),
        (None, "alone"),
        (7, None),
    ]
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(expected)
    assert simhash.drop_near_duplicates(documents(spark, [])).collect() == []


def test_sample_document_clusters_match_brute_force(spark, sample_dir):
    docs = (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    ids = docs["doc_id"]
    hashes = list(map(plain_fingerprint, docs["text"]))
    labels = label_connected_components(
        len(ids), close_pairs(np.array(hashes, np.uint64), 3)
    )
    expected = [
        (doc_id, f"{value:016x}", ids[label])
        for doc_id, value, label in zip(ids, hashes, labels)
    ]
    assert (
        sorted(simhash.near_duplicate_groups(spark, sample_dir).collect()) == expected
    )
