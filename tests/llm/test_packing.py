"""Tests that sequence packing preserves all tokens, leaves no gaps and is as dense as best fit."""

import bisect
import zlib
from collections import Counter, defaultdict
from math import ceil

import numpy as np
import pytest
from pyspark.sql.functions import expr
from tokenizers import Tokenizer

from lotledger.llm import packing
from lotledger.llm.patterns import fit_repeats, enumerate_full_patterns, plan_sequences
from lotledger.llm.tokenizer import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    add_placeholder_columns,
)


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    free_space: list[int] = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def count_gapless_sequences(rows: list, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def test_enumerates_all_exact_fit_patterns_of_up_to_three_lengths():
    histogram = np.bincount([1, 2, 3, 4, 5, 8], minlength=9)
    expected = [
        (3, 3, 2),
        (4, 2, 2),
        (4, 3, 1),
        (4, 4, 0),
        (5, 2, 1),
        (5, 3, 0),
        (8, 0, 0),
    ]
    assert sorted(map(tuple, enumerate_full_patterns(histogram).tolist())) == expected


def test_fit_repeats_satisfies_nnls_optimality_conditions():
    histogram = np.append(0, np.random.default_rng(1).integers(0, 100, 40))
    patterns = enumerate_full_patterns(histogram)
    packing_matrix = np.array(
        [np.bincount(pattern, minlength=41)[1:] for pattern in patterns]
    ).T
    repeats = fit_repeats(patterns, histogram)
    neg_gradient = packing_matrix.T @ (histogram[1:] - packing_matrix @ repeats)
    assert repeats.min() >= 0
    assert neg_gradient.max() < 0.05
    assert np.abs(neg_gradient[repeats > 0]).max() < 0.05


@pytest.mark.parametrize("typical", [8, 60, 150, 400])
def test_plan_covers_all_pieces_and_matches_best_fit_efficiency(typical):
    lengths = np.random.default_rng(typical).lognormal(np.log(typical), 0.8, 20_000)
    lengths = lengths.astype(int) % 512 + 1
    plan = plan_sequences(np.bincount(lengths, minlength=513))
    planned_counts = Counter()
    for pattern, repeats in plan:
        assert sum(pattern.elements()) <= 512
        planned_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert planned_counts == Counter(lengths.tolist())
    assert sum(repeats for _, repeats in plan) <= 1.001 * best_fit_decreasing(
        lengths.tolist(), 512
    )


def test_preserves_all_tokens_of_edge_case_long_and_duplicate_rows(spark):
    path = resolve_tokenizer_path(packing.TOKENIZER)
    reference = Tokenizer.from_file(path)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_random_text(1, 30_000),
        " a" * 63,
        " a" * 64,
        " a" * 127,
        "twice",
        "twice",
    ]
    ids = [None, *range(1, len(texts) - 1), len(texts) - 2]
    docs_df = add_placeholder_columns(
        documents(spark, texts, ids), "piece", "ids", "length"
    )
    rows = packing.pack_pieces(
        packing.tokenize_and_split(docs_df, path, capacity=64), capacity=64
    ).collect()
    expected = Counter()
    for doc_id, text in zip(ids, texts):
        tokens = np.array(
            reference.encode(text or "", add_special_tokens=False).ids + [0], "<u4"
        )
        for piece, stop in enumerate(
            range((len(tokens) - 1) % 64 + 1, len(tokens) + 1, 64)
        ):
            start = max(stop - 64, 0)
            blob = tokens[start:stop].tobytes()
            expected[doc_id, piece, start, stop - start, blob, zlib.crc32(blob)] += 1
    assert Counter(row[:6] for row in rows) == expected
    count_gapless_sequences(rows, 64)


def test_documents_round_trip_through_assembled_sequences(spark):
    path = resolve_tokenizer_path(packing.TOKENIZER)
    texts = [None, *(generate_random_text(size, size) for size in range(0, 90, 7))]
    packed_df = packing.pack_pieces(
        packing.tokenize_and_split(documents(spark, texts), path, 32), 32
    )
    pieces_by_doc = defaultdict(dict)
    for sequence in packing.assemble_sequences(packed_df).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(ids) == sum(piece.length for piece in sequence.pieces) <= 32
        for offset, length, doc_id, piece in sequence.pieces:
            pieces_by_doc[doc_id][piece] = ids[offset : offset + length]
    reference = Tokenizer.from_file(path)
    for doc_id, text in enumerate(texts):
        *tokens, eos_id = (
            token for _, ids in sorted(pieces_by_doc[doc_id].items()) for token in ids
        )
        assert (reference.decode(tokens), eos_id) == (text or "", 0)


def test_handles_skewed_lengths_and_preserves_extra_columns(spark):
    pieces_df = spark.range(9_000).select(
        expr("if(id % 3 > 0, 7, id % 50 + 1) AS length")
    )
    rows = packing.pack_pieces(
        add_placeholder_columns(pieces_df, "rank", "lane", "offset", "a.b"), 50
    ).collect()
    assert len(rows) == 9_000
    assert {(row.rank, row.lane, row["a.b"]) for row in rows} == {("mine",) * 3}
    best_fit_count = best_fit_decreasing([row.length for row in rows], 50)
    assert count_gapless_sequences(rows, 50) <= best_fit_count


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    pieces_df = packing.tokenize_and_split(
        documents(spark, []), resolve_tokenizer_path(packing.TOKENIZER)
    )
    assert packing.pack_pieces(pieces_df).collect() == []
    with pytest.raises(ValueError, match="3 pieces"):
        packing.pack_pieces(
            spark.sql("SELECT explode(array(NULL, 0, 5, 11)) AS length"), 10
        )


def test_sample_documents_pack_near_optimally(spark, sample_dir):
    rows = packing.packed_documents(spark, sample_dir).collect()
    assert (
        count_gapless_sequences(rows, 2048)
        <= ceil(sum(row.length for row in rows) / 2048) + 1
    )
