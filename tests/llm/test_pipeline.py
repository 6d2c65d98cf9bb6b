"""Tests that each pipeline stage is applied and clean documents pass through unchanged."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from lotledger.llm.frames import read_table, store
from lotledger.llm.tokenizer import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_random_text,
    add_placeholder_columns,
)


def write_corpus(data_dir, rows: list[tuple]) -> str:
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.nulls(len(rows), pa.string()),
        "source": pa.nulls(len(rows), pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    pq.write_table(pa.table(columns), data_dir / "documents.parquet")
    labels = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}).empty_table()
    pq.write_table(labels, data_dir / "labels.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # The insult and the credential are synthetic test data.
    passage = generate_random_text(0, 60)
    leaked_secret = 'token = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"'
    clean_rows = [
        (1, generate_random_text(1, 40_000)),
        (None, generate_random_text(2, 30)),
        (3, None),
    ]
    rows = [
        *clean_rows,
        clean_rows[1],
        (4, "you stupid idiot"),
        (5, generate_random_text(1, 40_000) + " again"),
        (6, ""),
        (7, f"{generate_random_text(7, 90)}\n{passage}"),
        (8, passage),
        (9, f"{generate_random_text(9, 20)} {leaked_secret}"),
    ]
    data_dir = write_corpus(tmp_path, rows)
    conflicting_cols = [
        "score",
        "fingerprint",
        "n_words",
        "findings",
        "redacted",
        "others",
        "length",
    ]
    docs_df = add_placeholder_columns(
        read_table(spark, data_dir, "documents"), *conflicting_cols
    )
    dropped_ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = store(stage(spark, docs_df, data_dir), name)
        assert output_df.dtypes == docs_df.dtypes
        dropped_ids.append(
            {
                row[0]
                for row in docs_df[["doc_id"]]
                .exceptAll(output_df[["doc_id"]])
                .collect()
            }
        )
        docs_df = output_df
    assert dropped_ids == [{4}, {None, 5, 6}, {8}, set()]

    expected = dict(clean_rows) | {
        7: f"{generate_random_text(7, 90)}\n",
        9: f'{generate_random_text(9, 20)} token = "[REDACTED]"',
    }
    assert {row.doc_id: row.text for row in docs_df.collect()} == expected
    for row in docs_df.collect():
        assert row.n_chars == (row.text and len(row.text))
        assert {row[name] for name in conflicting_cols} == {"mine"}

    pieces = (
        corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
        .orderBy("piece")
        .collect()
    )
    reference = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    for doc_id, text in expected.items():
        ids = np.frombuffer(
            b"".join(row.ids for row in pieces if row.doc_id == doc_id), "<u4"
        )
        assert reference.decode(ids[:-1].tolist()) == (text or "")


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_unfiltered_edge_case_rows(spark, tmp_path, name, stage):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, "said twice")] * 2,
        (3, generate_random_text(1, 60_000)),
    ]
    data_dir = write_corpus(tmp_path, rows)
    conflicting_cols = [
        "score",
        "row",
        "copy",
        "others",
        "old_size",
        "n_removed",
        "_work",
        "piece",
    ]
    docs_df = add_placeholder_columns(
        read_table(spark, data_dir, "documents"), *conflicting_cols
    )
    result = stage(spark, docs_df, data_dir).collect()
    if name == "best_fit_packing":
        first_piece_counts = Counter(row.doc_id for row in result if row.piece == 0)
        assert first_piece_counts == Counter(doc_id for doc_id, _ in rows)
        assert [row.length for row in result if row.doc_id in (0, 1)] == [1, 1]
    elif name == "simhash_near_dedup":
        assert Counter(result) == {
            row: 1 for row in docs_df.collect() if row.doc_id not in (1, 2)
        }
    else:
        assert Counter(result) == Counter(docs_df.collect())


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []
