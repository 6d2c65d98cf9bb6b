"""Detect and redact credentials, using a random forest to filter out false positives.

Broad regexes extract candidates, including checksums, identifiers and placeholders. The forest is
trained on labelled findings and then compiled to one SQL expression, so a scan is a single
projection of built-in functions: no shuffle, and no Python on the executors.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from lotledger.llm.frames import read_table, text_or_empty, unique_column_name
from lotledger.llm.secret_examples import generate_seed_findings
from lotledger.llm.secret_features import CANDIDATE_PATTERN, features
from lotledger.session import materialize

MASK = "[REDACTED]"
_TREE_SPLIT = re.compile(r"If \(feature (\d+) <= (\S+)\)")
_BLOCK_SIZE = 256


@dataclass(frozen=True)
class Forest:
    """Decision trees as SQL expressions that return 0 or 1 for a feature array named ``x``."""

    trees: tuple[str, ...]


def train_forest(
    findings: DataFrame,
    num_trees: int = 25,
    max_depth: int = 7,
    max_findings: int = 200_000,
) -> Forest:
    """Fit a random forest to rows of ``value``, ``before``, ``after``, ``path`` and ``is_secret``.

    Trains on up to ``max_findings`` rows, sampled by hash. Rows without a value or label are
    dropped, and other NULLs are treated as empty strings. Raises ``ValueError`` if no rows remain.
    """
    text_cols = [text_or_empty(name) for name in ("value", "before", "after", "path")]
    train_df = materialize(
        findings.filter("value != '' AND is_secret IS NOT NULL")
        .select(*text_cols, col("is_secret").cast("double"))
        .toDF("value", "before", "after", "path", "label")
        .orderBy(xxhash64("value", "before", "after", "path", "label"))
        .limit(max_findings)
    )
    if train_df.isEmpty():
        raise ValueError("There is no labelled finding to learn from.")
    feature_vector = array_to_vector(features(*map(col, train_df.columns[:4])))
    classifier = RandomForestClassifier(
        numTrees=num_trees,
        maxDepth=max_depth,
        minInstancesPerNode=5,
        featureSubsetStrategy="0.5",
        seed=1,
    )
    model = classifier.fit(
        materialize(train_df.select("label", feature_vector.alias("features")))
    )
    return Forest(
        tuple(_tree_to_sql(iter(t.toDebugString.splitlines()[1:])) for t in model.trees)
    )


def scan_secrets(
    docs: DataFrame,
    forest: Forest,
    text_col: str = "text",
    path_col: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Scan the full text of each document and add ``findings`` and ``redacted`` columns.

    Each finding has ``start`` (0-based character offset), ``length``, ``score`` (the fraction of
    trees voting for it) and ``is_secret`` (``score >= threshold``). Only secrets are redacted. NULL
    text has no findings and stays NULL, and a NULL path is treated as empty. All rows are kept,
    including duplicates, and existing columns with those two names are overwritten. Empty input
    yields an empty result.
    """
    temp_cols = [
        unique_column_name(docs, name)
        for name in ("values", "gaps", "features", "scores", "ends")
    ]
    candidates, gaps, _, scores, end_offsets = map(col, temp_cols)
    text = text_or_empty(text_col)
    path = text_or_empty(path_col) if path_col else lit("")

    def extract_features(value: Column, i: Column) -> Column:
        return features(value, gaps[i], gaps[i + 1], path)

    def build_finding(value: Column, i: Column) -> Column:
        return struct(
            (end_offsets[i] - length(value)).alias("start"),
            length(value).alias("length"),
            scores[i].alias("score"),
            (scores[i] >= threshold).alias("is_secret"),
        )

    def redact_segment(value: Column, i: Column) -> Column:
        return concat(when(scores[i] >= threshold, MASK).otherwise(value), gaps[i + 1])

    score_sql = f"({' + '.join(forest.trees)}) / {len(forest.trees)}"
    temp_exprs = [
        regexp_extract_all(text, lit(CANDIDATE_PATTERN), 0),
        when(size(candidates) > 0, F.split(text, CANDIDATE_PATTERN)),
        transform(candidates, extract_features),
        F.expr(f"transform({temp_cols[2]}, x -> {score_sql})"),
        transform(candidates, lambda value, i: length(gaps[i]) + length(value)),
    ]
    for name, expr in zip(temp_cols, temp_exprs):
        docs = docs.withColumn(name, expr)
    redacted = concat_ws("", gaps[0], transform(candidates, redact_segment))
    output_cols = {
        "findings": transform(candidates, build_finding),
        "redacted": when(array_max(scores) >= threshold, redacted).otherwise(
            col(text_col)
        ),
    }
    return (
        docs.withColumn(temp_cols[-1], _cumulative_sums(end_offsets))
        .withColumns(output_cols)
        .drop(*temp_cols)
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's candidate and secret counts, findings and redacted-text digest."""
    docs = read_table(spark, data_dir, "documents")
    scanned_df = scan_secrets(
        docs, train_forest(generate_seed_findings(spark)), path_col="source"
    )
    return scanned_df.select(
        "doc_id",
        size("findings").alias("n_candidates"),
        size(F.filter("findings", lambda finding: finding["is_secret"])).alias(
            "n_secrets"
        ),
        "findings",
        sha2(text_or_empty("redacted"), 256).alias("redacted_sha256"),
    )


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert the subtree starting at the next line of a tree's debug string to SQL."""
    line = next(lines)
    if not (split := _TREE_SPLIT.search(line)):
        return str(round(float(line.split()[-1])))
    left_sql = _tree_to_sql(lines)
    next(lines)
    return f"if(x[{split[1]}] <= {split[2]}D, {left_sql}, {_tree_to_sql(lines)})"


def _cumulative_sums(values: Column) -> Column:
    """Return an array's cumulative sums, computed in blocks to stay efficient on long arrays."""

    def sum_array(array: Column) -> Column:
        return aggregate(array, lit(0), lambda acc, x: acc + x)

    def append_block_sums(acc: Column, start: Column) -> Column:
        previous_total = coalesce(try_element_at(acc, lit(-1)), lit(0))
        block = F.slice(values, start, _BLOCK_SIZE)
        sums = transform(
            block,
            lambda _, i: previous_total + sum_array(F.slice(values, start, i + 1)),
        )
        return concat(acc, sums)

    block_starts = sequence(lit(1), size(values) + 1, lit(_BLOCK_SIZE))
    return aggregate(block_starts, F.array().cast("array<int>"), append_block_sums)
