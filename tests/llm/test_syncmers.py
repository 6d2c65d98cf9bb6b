"""Test that anchors are closed syncmers, selected independently of the surrounding text."""

import pytest
from pyspark.sql.functions import col, lit
from xxhash import xxh64_intdigest

from lotledger.llm.syncmers import anchors, fingerprint, likeness, matching_positions
from tests.llm.corpus import (
    documents,
    get_physical_plan,
    generate_random_text,
    add_placeholder_columns,
)


def spark_hash(words: list[str]) -> int:
    value = 42
    for word in words:
        value = xxh64_intdigest(word.encode(), value)
    return value - (value >> 63 << 64)


def brute_force_syncmers(text: str, k: int, s: int) -> list[tuple[int, int]]:
    words, syncmers = text.split(), []
    for start in range(len(words) - k + 1):
        kmer = words[start : start + k]
        smer_hashes = [
            spark_hash(kmer[offset : offset + s]) for offset in range(k - s + 1)
        ]
        if min(smer_hashes) in (smer_hashes[0], smer_hashes[-1]):
            syncmers.append((start, spark_hash(kmer)))
    return syncmers or [(0, spark_hash(words))][: len(words)]


def evaluate_pair_metric(spark, metric, left: str | None, right: str | None):
    text_cols = (lit(text).cast("string") for text in (left, right))
    pair_df = spark.range(1).select(*map(anchors, text_cols)).toDF("a", "b")
    return pair_df.select(metric(col("a"), col("b"))).first()[0]


@pytest.mark.parametrize(("k", "s"), [(8, 2), (2, 1), (13, 1)])
def test_anchors_match_brute_force(spark, k, s):
    texts = [
        None,
        "",
        " \n",
        "a " * 30,
        generate_random_text(0, 20_000),
        generate_random_text(1, 300, vocabulary=3),
    ]
    texts += [generate_random_text(size, size) for size in range(1, 25)]
    for row in fingerprint(documents(spark, texts), k=k, s=s).collect():
        assert row.anchors == brute_force_syncmers(row.text or "", k, s)


def test_anchor_density_and_max_gap_are_within_bounds(spark):
    syncmers = (
        fingerprint(documents(spark, [generate_random_text(0, 20_000)]), k=12, s=3)
        .first()
        .anchors
    )
    assert len(syncmers) / 20_000 == pytest.approx(2 / 10, abs=0.01)
    assert max(b.position - a.position for a, b in zip(syncmers, syncmers[1:])) <= 9


def test_shifted_passage_matches_at_expected_offsets(spark):
    passage = generate_random_text(0, 200)
    left = f"{generate_random_text(1, 10)} {passage}"
    right = f"{generate_random_text(2, 45)} {passage} {generate_random_text(3, 9)}"
    expected = [
        (10 + position, 45 + position)
        for position, _ in brute_force_syncmers(passage, 8, 2)
    ]
    assert evaluate_pair_metric(spark, matching_positions, left, right) == expected
    assert evaluate_pair_metric(spark, matching_positions, None, "") == []


def test_similarity_reflects_text_overlap(spark):
    shared = generate_random_text(0, 2000)
    unique_a = generate_random_text(1, 2000)
    unique_b = generate_random_text(2, 2000)
    assert (
        evaluate_pair_metric(spark, likeness, shared, shared.replace(" ", "\n ")) == 1
    )
    assert (
        evaluate_pair_metric(spark, likeness, shared, unique_a)
        == evaluate_pair_metric(spark, likeness, shared, None)
        == 0
    )
    assert evaluate_pair_metric(spark, likeness, None, "") == 1
    assert (
        0.28
        < evaluate_pair_metric(
            spark, likeness, f"{shared} {unique_a}", f"{shared} {unique_b}"
        )
        < 0.38
    )


def test_scripts_without_spaces_are_tokenized_by_character(spark):
    text = "".join(chr(0x4E00 + 7 * n) for n in range(400))
    assert evaluate_pair_metric(spark, likeness, text, text[:360]) > 0.8


def test_fingerprint_preserves_rows_without_python_udfs_or_shuffles(spark):
    docs_df = add_placeholder_columns(
        documents(spark, ["a b", "a b"], [None, None]), "anchors", "hash"
    )
    rows = fingerprint(docs_df).collect()
    assert [(row.hash, row.anchors) for row in rows] == [
        ("mine", brute_force_syncmers("a b", 8, 2))
    ] * 2
    assert fingerprint(documents(spark, [])).collect() == []
    plan = get_physical_plan(
        fingerprint(spark.range(3).selectExpr("string(id) AS text"))
    )
    assert "Python" not in plan and "Exchange" not in plan
