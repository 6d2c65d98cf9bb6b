"""Test lexicon matching of obfuscated terms, allowlisted phrases, and fitting from labels.

The insults here are synthetic test data.
"""

from pathlib import Path

import pytest

from lotledger.llm import toxicity
from lotledger.llm.lexicon import INSULTS, TextNormalizer, Lexicon, LexiconMatcher
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_random_text,
    add_placeholder_columns,
)

SEED_LEXICON = Lexicon(INSULTS)


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("You IDIOTS!", ["idiot*"]),
        ("1d10t, m0r0n and $tup1d l05er", ["idiot*", "moron*", "stupid", "loser"]),
        ("іdіоt ｊｅｒｋ sc\u200bum", ["idiot*", "jerk", "scum"]),
        ("scum$$$ jerk###", ["scum", "jerk"]),
        ("go  to\nhell", ["go to hell"]),
        ("an oxymoron, a closer look, jerky", []),
        ("a knee-jerk reply about pond scum", []),
        ("jerk chicken, jerk", ["jerk"]),
    ],
)
def test_matcher_finds_expected_terms(text, terms):
    assert [
        list(INSULTS)[term_index]
        for term_index in LexiconMatcher(SEED_LEXICON).find(text)[1]
    ] == terms


def test_numbers_and_prices_are_not_decoded_as_leetspeak():
    assert TextNormalizer().words("room 455 costs $7175") == [
        "room",
        "455",
        "costs",
        "7175",
    ]


def test_word_matches_at_most_once_and_empty_lexicon_matches_nothing():
    assert LexiconMatcher(Lexicon({"grum*": 0.2, "grump": 0.9, "gru*": 0.5})).find(
        "grump"
    ) == (1, [1])
    assert LexiconMatcher(Lexicon({"grump+": 1.0})).find("grump grumpy") == (2, [0])
    assert LexiconMatcher(Lexicon({}, ())).find("any text") == (2, [])


def test_scores_are_normalized_by_document_length(spark):
    texts = [
        "you idiot",
        f"{generate_random_text(0, 2000)} idiot",
        generate_random_text(1, 200_000) + " idiot" * 4000,
    ]
    rows = sorted(
        toxicity.score_toxicity(
            documents(spark, texts + EDGE_CASE_TEXTS), SEED_LEXICON
        ).collect()
    )
    assert [row.predicted for row in rows[:3]] == [1, 0, 1]
    assert all(0 < row.score < 1 for row in rows[:3])
    assert {(row.score, row.predicted) for row in rows[3:]} == {(0, 0)}


def test_drop_toxic_preserves_other_rows_and_columns_in_one_udf_pass(spark):
    docs_df = documents(spark, ["fine", "fine", None, "moron"], [1, 1, None, 2])
    filtered_df = toxicity.drop_toxic(
        add_placeholder_columns(docs_df, "score", "_score"), SEED_LEXICON
    )
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    expected = [(1, "fine", "mine", "mine")] * 2 + [(None, None, "mine", "mine")]
    assert sorted(filtered_df.collect(), key=str) == expected
    assert toxicity.drop_toxic(documents(spark, []), SEED_LEXICON).collect() == []


def test_fit_lexicon_learns_new_terms_without_overfitting_to_duplicates(spark):
    texts = [
        generate_random_text(n, 100) + f" blarg{'aeiou'[n % 5]}" * 2 * (n % 8 == 0)
        for n in range(400)
    ]
    texts += [f"{generate_random_text(0, 100)} bystander blarga"] * 40
    rows = [(n, int("blarg" in text)) for n, text in enumerate(texts)] + [
        (None, 1),
        (3, None),
    ]
    labels_df = spark.createDataFrame(rows * 2, "doc_id long, toxic int")
    lexicon = toxicity.fit_lexicon(documents(spark, texts), labels_df)
    assert "bystander" not in lexicon.weights
    unseen_df = documents(
        spark,
        [
            generate_random_text(-1, 100),
            f"{generate_random_text(-2, 100)} bl4rgy blargs",
        ],
    )
    scored_rows = sorted(toxicity.score_toxicity(unseen_df, lexicon).collect())
    assert [row.predicted for row in scored_rows] == [0, 1]


def test_fit_lexicon_falls_back_to_seed_without_labels(spark):
    labels_df = spark.createDataFrame([], "doc_id long, toxic int")
    assert (
        toxicity.fit_lexicon(documents(spark, EDGE_CASE_TEXTS), labels_df)
        == SEED_LEXICON
    )


def test_held_out_precision_and_recall(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    scored_df = toxicity.toxicity_scores(spark, data_dir).filter("held_out")
    labeled_df = scored_df.join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    labeled_df = labeled_df.join(
        docs_df.selectExpr("doc_id", "split(text, ' ') AS words"), "doc_id"
    )
    # Exclude repetitive junk from recall: it keeps its source text's label but not its insults.
    is_prose = "size(array_distinct(words)) > size(words) / 4"
    assert labeled_df.filter("predicted = 1").selectExpr("avg(toxic)").first()[0] > 0.95
    assert (
        labeled_df.filter(f"toxic = 1 AND {is_prose}")
        .selectExpr("avg(predicted)")
        .first()[0]
        > 0.95
    )
