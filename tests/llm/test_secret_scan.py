"""Tests that the forest classifier detects credentials and rejects false positives.

All credentials are synthetic test data.
"""

from hashlib import sha1

import pytest
from pyspark.sql.functions import bool_and, bool_or, col, concat, regexp_replace

from lotledger.llm.secret_examples import generate_seed_findings
from lotledger.llm.secret_scan import MASK, scan_secrets, train_forest
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_random_text,
    add_placeholder_columns,
)

HEX = sha1(b"made up").hexdigest()
MIXED = "q7RzK2mXv9LpT4wBn8YcD3fHs6JgA1eUo5Nk"
KEY_BLOCK = (
    f"-----BEGIN RSA PRIVATE KEY-----\n{MIXED}\n{HEX}\n-----END RSA PRIVATE KEY-----"
)
SECRETS = [
    ('it reads token = "{}" there', HEX),
    ('IT!! TOKEN = "{}"!! THERE', HEX.upper()),
    ("export SERVICE_API_KEY={}\n", MIXED),
    ("Authorization: Bearer {}", MIXED),
    ("I pasted {} by mistake", f"ghp_{MIXED}"),
    ("password: {}\n", "xT9#mQ2vLp"),
    ("mysql://root:{}@db.example.com", "h7Kq2Zx9Wm"),
    ("the file holds\n{}\nand no more", KEY_BLOCK),
]
FALSE_POSITIVES = [
    f"fixed in commit {HEX} last week",
    f'checksum = "{HEX}"',
    "request_id=3f2b8c1e-9d4a-4e7b-b1c6-5a0d8e2f7c93",
    "call AbstractRequestHandlerFactory first",
    'api_key = "your_api_key_here"',
    "password=${DATABASE_PASSWORD}",
    "token: xxxxxxxxxxxxxxxxxxxxxxxx",
]


@pytest.fixture(scope="module")
def forest(spark):
    return train_forest(generate_seed_findings(spark))


def test_secrets_are_located_and_masked(spark, forest):
    texts = [template.format(secret) for template, secret in SECRETS]
    for row in scan_secrets(documents(spark, texts), forest).collect():
        template, secret = SECRETS[row.doc_id]
        assert row.redacted == template.format(MASK)
        assert [row.text[f.start : f.start + f.length] for f in row.findings] == [
            secret
        ]


def test_forest_rejects_false_positive_candidates(spark, forest):
    for row in scan_secrets(documents(spark, FALSE_POSITIVES), forest).collect():
        assert [finding.is_secret for finding in row.findings] == [False], row.text
        assert row.redacted == row.text


def test_classifies_held_out_findings_accurately(spark, forest):
    holdout_df = generate_seed_findings(spark, 7_000).offset(6_000)
    texts_df = holdout_df.select(
        concat("before", "value", "after").alias("text"), "path", "is_secret"
    )
    scanned_df = scan_secrets(texts_df, forest, path_col="path")
    assert (
        scanned_df.selectExpr("avg(int((redacted != text) = is_secret))").first()[0]
        > 0.95
    )


def test_forest_learns_path_features_from_labelled_findings(spark):
    rows = [
        (MIXED, "token=", None, "app/.env", True),
        (MIXED, "token=", None, "tests/a.py", False),
    ]
    rows = rows * 30 + [(None, "", "", "", True), (HEX, "", "", "", None)]
    schema = "value string, before string, after string, path string, is_secret boolean"
    forest = train_forest(spark.createDataFrame(rows, schema))
    files = [(f"token={HEX}", path) for path in ("b/.env", "test/b")]
    docs_df = spark.createDataFrame(files, "text string, path string")
    scanned_rows = scan_secrets(docs_df, forest, path_col="path").collect()
    assert [row.findings[0].is_secret for row in scanned_rows] == [True, False]
    with pytest.raises(ValueError, match="no labelled"):
        train_forest(spark.createDataFrame([], schema))


def test_handles_edge_case_long_and_duplicate_rows(spark, forest):
    clean_texts = [
        *EDGE_CASE_TEXTS,
        generate_random_text(0, 100_000),
        "a" * 200_000,
        "= " * 50_000,
        "same",
        "same",
    ]
    text_with_secrets = f"🙂 commit {HEX} and secret={MIXED}\n" * 400
    docs_df = documents(
        spark, [*clean_texts, text_with_secrets], [None] * (len(clean_texts) + 1)
    )
    rows = scan_secrets(
        add_placeholder_columns(docs_df, "findings", "_values", "x"), forest
    ).collect()
    assert len(rows) == len(clean_texts) + 1
    for row in rows:
        assert row.x == row["_values"] == "mine"
        assert row.redacted == (row.text and row.text.replace(MIXED, MASK))
        matches = [row.text[f.start : f.start + f.length] for f in row.findings]
        assert matches == [HEX, MIXED] * 400 * (row.text == text_with_secrets)
    assert scan_secrets(documents(spark, []), forest).collect() == []


def test_redacts_only_secret_tokens_in_sample_documents(spark, forest, sample_dir):
    scanned_df = scan_secrets(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), forest
    )
    expected = regexp_replace("text", '(?i)(?<=token = ")[0-9a-f]{40}', MASK)
    is_correct = col("redacted") == expected
    is_changed = col("redacted") != col("text")
    assert scanned_df.select(bool_and(is_correct), bool_or(is_changed)).first() == (
        True,
        True,
    )
    assert "Python" not in get_physical_plan(
        scanned_df
    ) and "Exchange" not in get_physical_plan(scanned_df)
