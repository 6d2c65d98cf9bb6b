"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the input table directory. All but the
last preserve the input schema and update ``n_chars`` when the text changes. Extra columns pass
through, even if their names collide with an operator's internal columns. Every stage returns empty
output for empty input, accepts NULL in any column, and processes text without truncation.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from lotledger.llm import packing, secret_scan, simhash, substrings, toxicity
from lotledger.llm.frames import read_table, store
from lotledger.llm.secret_examples import generate_seed_findings
from lotledger.llm.tokenizer import resolve_tokenizer_path
from lotledger.operators.frames import ensure_min_partitions
from lotledger.session import session_builder


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out toxic documents using a lexicon trained on the labels in ``sf_dir``.

    Documents scoring exactly at the threshold are dropped. Documents without words are kept, and
    duplicate rows are either all kept or all dropped.
    """
    return toxicity.drop_toxic(
        ensure_min_partitions(docs), toxicity.fit_corpus_lexicon(spark, docs, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash cluster, keeping the row with the smallest id (NULLs last).

    Ties are broken by row hash. Documents without words form a single cluster.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of repeated passages of 35+ words, including in duplicate rows.

    A document is dropped only if this removes all its words. NULL and empty texts are unchanged.
    """

    def remove_passages(df: DataFrame) -> DataFrame:
        deduplicated = substrings.remove_repeated_substrings(df, window=35)
        return deduplicated.filter("n_words = 0 OR n_removed < n_words")

    return _apply_text_transform(docs, remove_passages)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials, using the ``source`` column as the document path.

    All rows are kept, including duplicates. NULL texts and texts without secrets are unchanged.
    """
    forest = secret_scan.train_forest(generate_seed_findings(spark))

    def redact(df: DataFrame) -> DataFrame:
        scanned = secret_scan.scan_secrets(df, forest, path_col="others.source")
        return scanned.withColumn("text", col("redacted"))

    return _apply_text_transform(docs, redact)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids and its position in a 2,048-token sequence.

    NULL or empty text yields one single-token chunk, and duplicate rows yield duplicate chunks.
    ``doc_id`` is the only input column returned.
    """
    return packing.pack_pieces(
        packing.tokenize_and_split(docs, resolve_tokenizer_path(packing.TOKENIZER))
    )


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(session_builder().getOrCreate(), args.corpus).write.parquet(args.output)


def _apply_text_transform(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Transform the text column, nesting the other columns in a struct to avoid name collisions."""
    passthrough = struct("*").dropFields("text").alias("others")
    transformed = transform(
        docs.select("doc_id", "text", length("text").alias("old_size"), passthrough)
    )
    text_length = length("text")
    updated_columns = {
        "text": col("text"),
        "n_chars": when(text_length != col("old_size"), text_length).otherwise(
            col("others")["n_chars"]
        ),
    }
    columns = (
        updated_columns.get(name, col("others")[name]).alias(name)
        for name in docs.columns
    )
    return transformed.select(*columns)


if __name__ == "__main__":
    main()
