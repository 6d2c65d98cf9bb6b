"""Score toxicity with a weighted lexicon, and extend the lexicon from labelled texts.

A text's density is the total weight of its matched terms per word. Its score increases with density
from 0 towards 1. Scoring takes a single pass with no shuffle.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, exp, expr, struct, xxhash64
from xxhash import xxh32_intdigest

from lotledger.llm.batches import batch_udf
from lotledger.llm.frames import read_table, store, text_or_empty, unique_column_name
from lotledger.llm.lexicon import INSULTS, TextNormalizer, Lexicon, LexiconMatcher
from lotledger.operators.frames import union_all, ensure_min_partitions

THRESHOLD = 0.3
# Smoothing added to each text's word count, so that one mild term does not flag a short text.
_PADDING_WORDS = 20
_STEM_LENGTHS = range(4, 8)
# Minimum lift (toxic-to-clean frequency ratio) and minimum G statistic for a learned term.
_LEAST_LIFT, _LEAST_EVIDENCE = 10, 12
_ODDS_AGAINST = 10_000
_MAX_TERMS_IN_MEMORY = 500_000
_MATCHES_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("terms", pa.list_(pa.int32())),
        ("density", pa.float64()),
    ]
)


def score_toxicity(
    docs: DataFrame,
    lexicon: Lexicon,
    text_col: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add each full text's ``score``, and ``predicted``, which is 1 at or above ``threshold``.

    A NULL or empty text scores 0. All rows are preserved, including duplicates, and existing
    columns with either name are replaced. Empty input produces empty output.
    """
    scored = _with_score(docs, "score", lexicon, text_col)
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame,
    lexicon: Lexicon,
    text_col: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the rows scoring below ``threshold`` unchanged, including NULL and empty texts."""
    score_col = unique_column_name(docs, "score")
    return (
        _with_score(docs, score_col, lexicon, text_col)
        .filter(col(score_col) < threshold)
        .drop(score_col)
    )


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seed_lexicon: Lexicon = Lexicon(INSULTS),
    max_examples: int = 10_000,
    max_terms: int = 5_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> Lexicon:
    """Extend ``seed_lexicon`` with the words and stems that predict ``labels.toxic`` = 1.

    Trains on up to ``max_examples`` ids per label, sampled by hash, counting near duplicates once.
    Adds the ``max_terms`` most significant terms and calibrates scores so that :data:`THRESHOLD`
    best separates the examples. NULL labels and ids are ignored, and a text with both labels counts
    as toxic. Returns ``seed_lexicon`` unchanged unless both classes have examples.
    """
    examples = _sample_examples(docs, labels, max_examples, id_col, text_col)
    learned_weights = _select_discriminative_terms(examples, max_terms)
    if not learned_weights:
        return seed_lexicon
    uncalibrated = replace(
        seed_lexicon, weights={**learned_weights, **seed_lexicon.weights}
    )
    matches = examples.select(
        "toxic", _match_terms(col("text"), uncalibrated).alias("found")
    )
    return _calibrate_lexicon(
        uncalibrated, seed_lexicon, matches.select("toxic", "found.*").toArrow()
    )


def is_held_out(doc_id: Column) -> Column:
    """Return whether an id is in the deterministic 25% holdout set reserved for evaluation."""
    return crc32(doc_id.cast("string")) % 4 == 2


def fit_corpus_lexicon(spark: SparkSession, docs: DataFrame, data_dir: str) -> Lexicon:
    """Fit a lexicon on ``docs`` using the labels in ``data_dir``, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels")
    return fit_lexicon(docs, labels.filter(~is_held_out(col("doc_id"))))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a lexicon on 75% of the labels and score every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(
        ensure_min_partitions(docs), fit_corpus_lexicon(spark, docs, data_dir)
    )
    held_out = is_held_out(col("doc_id")).alias("held_out")
    return scored.select("doc_id", held_out, "score", "predicted")


def _with_score(
    docs: DataFrame, score_col: str, lexicon: Lexicon, text_col: str
) -> DataFrame:
    density = col(score_col)["density"]
    matched = docs.withColumn(score_col, _match_terms(text_or_empty(text_col), lexicon))
    return matched.withColumn(score_col, density / (density + lexicon.midpoint))


def _match_terms(text: Column, lexicon: Lexicon) -> Column:
    def init_task():
        matcher = LexiconMatcher(lexicon)
        weights = list(lexicon.weights.values())

        def match_text(text: str) -> tuple:
            n_words, terms = matcher.find(text)
            return (
                n_words,
                terms,
                sum(map(weights.__getitem__, terms)) / (n_words + _PADDING_WORDS),
            )

        return lambda texts: pa.array(map(match_text, texts.to_pylist()), _MATCHES_TYPE)

    return batch_udf(init_task, _MATCHES_TYPE)(text)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, id_col: str, text_col: str
) -> DataFrame:
    def compute_minhash(text: bytes) -> int:
        words = text.lower().split()
        shingles = map(b" ".join, zip(words, words[1:], words[2:]))
        return min(map(xxh32_intdigest, shingles), default=xxh32_intdigest(text))

    def minhash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(compute_minhash, texts.cast(pa.binary()).to_pylist()), pa.int64()
        )

    labels = labels.select(col(id_col).alias("id"), col("toxic").cast("int"))
    by_label = (labels.filter(col("toxic") == label).distinct() for label in (0, 1))
    sample = union_all(
        ids.orderBy(xxhash64("id")).limit(max_examples) for ids in by_label
    )
    examples = (
        docs.select(col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
        .join(broadcast(sample), "id")
        .withColumn("family", batch_udf(lambda: minhash_batch, pa.int64())("text"))
        .groupBy("family")
        .agg(F.max(struct("toxic", "text")).alias("example"))
    )
    return store(examples.select("example.*"), "examples")


def _select_discriminative_terms(
    examples: DataFrame, max_terms: int
) -> dict[str, float]:
    """Return the terms significantly more frequent in toxic examples, weighted by precision."""
    partial_counts = examples.mapInArrow(
        _count_terms, "term string, toxic int, texts long"
    )
    label_sums = [expr(f"sum(if(toxic = {label}, texts, 0))") for label in (1, 0)]
    counts = (
        partial_counts.groupBy("term").agg(*label_sums).toDF("term", "toxic", "clean")
    )
    # The empty term holds each label's total count, so that long texts are not mistaken for toxic.
    counts = store(counts.filter("toxic > 1 OR term = ''"), "terms")
    _, toxic_total, clean_total = counts.filter("term = ''").first() or ("", 0, 0)
    if not toxic_total or not clean_total:
        return {}
    base_rate = toxic_total / (toxic_total + clean_total)
    g_statistic = expr(
        f"2 * (toxic * ln(toxic / ((toxic + clean) * {base_rate}D))"
        f" + clean * ln(greatest(clean, 1) / ((toxic + clean) * {1 - base_rate}D)))"
    )
    expected = col("clean") * (toxic_total / clean_total)
    precision = 1 - expected / col("toxic")
    # With this many comparisons some terms are significant by chance, so downweight weak evidence.
    posterior = 1 / (1 + _ODDS_AGAINST * exp(-g_statistic / 2))
    top_terms = (
        counts.filter(
            (col("toxic") >= _LEAST_LIFT * expected) & (g_statistic >= _LEAST_EVIDENCE)
        )
        .orderBy(g_statistic.desc(), "term")
        .limit(max_terms)
        .select("term", "toxic", precision * posterior)
        .collect()
    )
    # A stem whose occurrences nearly all come from one longer term would only add false positives.
    max_longer_count = Counter()
    for term, count, _ in top_terms:
        for stem in set(_stems({term})) - {term}:
            max_longer_count[stem] = max(max_longer_count[stem], count)
    return {
        term: weight
        for term, count, weight in top_terms
        if max_longer_count[term] < 0.9 * count
    }


def _stems(words: set[str]) -> list[str]:
    return [word[:n] + "+" for n in _STEM_LENGTHS for word in words if len(word) > n]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-label counts of words and stems, taken over the distinct words of each text."""

    def flush_counts(label: int) -> pa.RecordBatch:
        terms, counts[label] = counts[label], Counter()
        columns = [["", *terms], np.full(len(terms) + 1, label, np.int32)]
        return pa.record_batch(
            [*columns, [terms.total(), *terms.values()]], names=names
        )

    normalizer = TextNormalizer()
    counts = [Counter(), Counter()]
    names = ["term", "toxic", "texts"]
    for batch in batches:
        for label, text in zip(batch["toxic"].to_pylist(), batch["text"]):
            words = set(normalizer.words(text.as_py()))
            counts[label].update([*words, *_stems(words)])
            if len(counts[label]) > _MAX_TERMS_IN_MEMORY:
                yield flush_counts(label)
    yield from map(flush_counts, (0, 1))


def _calibrate_lexicon(
    lexicon: Lexicon, seed_lexicon: Lexicon, matches: pa.Table
) -> Lexicon:
    """Downweight terms that only occur in dense texts, and fit the score midpoint from matches."""
    is_toxic, density = matches["toxic"].to_numpy() == 1, matches["density"].to_numpy()
    term_lists = matches["terms"].combine_chunks()
    example_idx = term_lists.value_parent_indices().to_numpy()
    term_idx = term_lists.flatten().to_numpy()

    # The rare words of a heavily duplicated toxic text all look predictive, but always co-occur.
    # A text above the median density therefore gives each of its terms only partial weight.
    median_density = np.median(density[is_toxic & (density > 0)])
    match_weights = np.minimum(median_density / density[example_idx], 1)
    num_terms = len(lexicon.weights)
    scale_factors = (np.bincount(term_idx, match_weights, num_terms) + 1e-9) / (
        np.bincount(term_idx, minlength=num_terms) + 1e-9
    )
    weights = {
        t: round(w * scale, 6)
        for (t, w), scale in zip(lexicon.weights.items(), scale_factors.tolist())
    }
    weights.update(seed_lexicon.weights)

    totals = np.bincount(
        example_idx, np.array([*weights.values()])[term_idx], len(is_toxic)
    )
    density = totals / (matches["n_words"].to_numpy() + _PADDING_WORDS)
    cutoffs = median_density * np.geomspace(0.1, 1, 47)
    errors = np.array(
        [np.count_nonzero((density >= cutoff) != is_toxic) for cutoff in cutoffs]
    )
    # Unseen toxic texts match fewer learned terms than training examples, so ties use a low cutoff.
    cutoff = np.quantile(cutoffs[errors == errors.min()], 0.25, method="lower")
    return replace(
        lexicon, weights=weights, midpoint=float(cutoff * (1 - THRESHOLD) / THRESHOLD)
    )
