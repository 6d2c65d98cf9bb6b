"""Tests that chunked encoding exactly matches the tokenizers library's output for whole texts."""

import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from lotledger.llm import bpe
from lotledger.llm.batches import split_bytes, flatten_bytes
from lotledger.llm.chunks import find_chunk_bounds, repair_chunk_boundaries
from lotledger.llm.tokenizer import (
    BatchTokenizer,
    broadcast_tokenizer,
    blobs_to_id_lists,
    resolve_tokenizer_path,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    add_placeholder_columns,
)

FRAGMENTS = [
    *"ab Z9'.,!\n\t\r\x0b\x1c\x85\u00a0\u2003\u3000\u0301éßΣİ日語한🙂",
    *(
        "'s",
        "'ll",
        "  ",
        " ",
        " ",
        "the",
        "ing",
        "<|endoftext|>",
        "<|startoftext|>",
        "</w>",
    ),
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request) -> str:
    return resolve_tokenizer_path(request.param)


def encode_with_reference(reference: Tokenizer, texts: list) -> list[list[int]]:
    return [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def generate_fuzz_texts(seed: int) -> list[str]:
    # Synthetic test input, deliberately garbled.
    rng = random.Random(seed)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(80))) for _ in range(1500)]


def test_batch_encode_and_decode_match_reference(path):
    reference = Tokenizer.from_file(path)
    tokenizer = BatchTokenizer(reference.to_str())
    texts = generate_fuzz_texts(0)
    ids = blobs_to_id_lists(tokenizer.encode(pa.array(texts)))
    assert ids.to_pylist() == encode_with_reference(reference, texts)
    decoded = reference.decode_batch(ids.to_pylist(), skip_special_tokens=False)
    assert tokenizer.decode(ids[7:]).to_pylist() == decoded[7:]


@pytest.mark.parametrize("chunk_bytes", [1, 3, 16, 64])
def test_repairs_chunk_boundaries_for_any_chunk_size(path, chunk_bytes):
    reference = Tokenizer.from_file(path)
    tokenizer = BatchTokenizer(reference.to_str())
    texts = [
        *generate_fuzz_texts(chunk_bytes),
        "x" * 3000,
        " " * 3000,
        generate_random_text(1, 500).replace(" ", ""),
    ]
    data, text_bounds = flatten_bytes(pa.array(texts))
    chunk_bounds = find_chunk_bounds(data, text_bounds, chunk_bytes)
    unrepaired = tokenizer.encode(split_bytes(data, chunk_bounds))
    repaired = blobs_to_id_lists(
        repair_chunk_boundaries(tokenizer, data, text_bounds, chunk_bounds, unrepaired)
    )
    assert repaired.to_pylist() == encode_with_reference(reference, texts)
    assert blobs_to_id_lists(unrepaired).flatten() != repaired.flatten()


def test_chunk_boundaries_are_content_defined():
    def get_chunks(text: str) -> set[bytes]:
        data, text_bounds = flatten_bytes(pa.array([text]))
        return set(
            split_bytes(data, find_chunk_bounds(data, text_bounds, 64)).to_pylist()
        )

    passage = generate_random_text(1, 2000)
    assert (
        len(
            get_chunks(passage)
            - get_chunks(
                f"{generate_random_text(2, 33)} {passage} {generate_random_text(3, 50)}"
            )
        )
        <= 3
    )
    assert len(get_chunks(passage)) > 100


@pytest.mark.parametrize("budget", [1024, 2**20])
def test_shared_chunks_are_encoded_once_within_budget(spark, budget):
    passage = generate_random_text(1, 1000)
    texts_df = documents(
        spark, [f"{generate_random_text(n, 9 * n)} {passage}" for n in range(2, 6)]
    ).select("text")
    tokenizer_broadcast = broadcast_tokenizer(
        spark, resolve_tokenizer_path("word_bpe_49k.json")
    )
    chunk_cache = bpe._encode_shared_chunks(
        texts_df, tokenizer_broadcast, 64, budget
    ).value
    chunks = chunk_cache["chunk"].to_pylist()
    assert len(set(chunks)) == len(chunks) > 4
    assert all(chunk.decode() in passage for chunk in chunks)
    assert sum(map(len, chunks)) <= budget

    sentinel_cache = chunk_cache.set_column(2, "ids", pa.array([b"mark"] * len(chunks)))
    input_chunks = pa.array([b"new", chunks[0], b"new", chunks[1]], pa.large_binary())
    ids = bpe._encode_chunks(
        BatchTokenizer(tokenizer_broadcast.value), input_chunks, sentinel_cache
    ).to_pylist()
    assert [blob == b"mark" for blob in ids] == [False, True, False, True]


def test_edge_case_long_and_duplicate_rows_round_trip(spark, path):
    reference = Tokenizer.from_file(path)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_random_text(1, 250_000),
        generate_random_text(2, 900),
        generate_random_text(2, 900),
    ]
    docs_df = add_placeholder_columns(
        documents(spark, texts, [None] * len(texts)), "token_ids", "_fields", "a.b"
    )
    rows = bpe.decode(bpe.encode(docs_df, path), path).collect()
    assert sorted(map(str, (row.text for row in rows))) == sorted(map(str, texts))
    for row in rows:
        assert [row.token_ids] == encode_with_reference(reference, [row.text])
        assert row.decoded == reference.decode(row.token_ids, skip_special_tokens=False)
        assert row["_fields"] == row["a.b"] == "mine"


def test_decode_skips_null_and_unknown_ids(spark):
    df = spark.createDataFrame(
        [(None,), ([None, 0, 10**6, -1, 1],)], "token_ids array<int>"
    )
    decoded = bpe.decode(df, resolve_tokenizer_path("word_bpe_49k.json")).collect()
    assert [row.decoded for row in decoded] == ["", '! "']


def test_encode_handles_empty_input(spark):
    assert (
        bpe.encode(
            documents(spark, []), resolve_tokenizer_path("word_bpe_49k.json")
        ).collect()
        == []
    )


def test_rejects_tokenizer_that_cannot_encode_chunks_independently(spark, tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "other.json"))
    with pytest.raises(ValueError, match="independently"):
        broadcast_tokenizer(spark, str(tmp_path / "other.json"))


def test_sample_document_digests_match_reference(spark, sample_dir):
    reference = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    expected = []
    for doc_id, ids in zip(
        docs["doc_id"], encode_with_reference(reference, docs["text"])
    ):
        hash_inputs = " ".join(np.array(ids, str)), reference.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(sha256(value.encode()).hexdigest() for value in hash_inputs),
            )
        )
    assert sorted(bpe.token_digests(spark, sample_dir).collect()) == sorted(expected)
