"""Remove repeated passages by streaming text through suffix automata of reference shards.

The corpus is matched against itself. Streaming all of it through every shard would be quadratic,
so the reference is partitioned by content such that each text *segment* can match in only one
shard:

1. Split texts into segments by anchor (see ``automaton``). Identical windows share an anchor, so
   a segment whose anchor occurs only once has no repeats and is skipped.
2. Deduplicate the remaining segments to form the reference. Shard it by anchor, and build a suffix
   automaton per shard that records which of its sequences occur more than once.
3. Broadcast the automata of the most frequently used shards, up to a fixed word budget, and stream
   the documents through them. The other automata stay in the task that built them, where each
   distinct segment is matched once for all its copies.
4. Remove the maximal spans whose matching statistics reach the threshold.

A skewed anchor with more distinct segments than fit in a shard, such as a common line that appears
in many different contexts, goes through the same steps again with whole windows as anchors.
"""

import re
from dataclasses import dataclass
from math import ceil

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    inline,
    lit,
    pmod,
    regexp_extract_all,
    regexp_replace,
    sha2,
    struct,
    trim,
    xxhash64,
)

from lotledger.llm.automaton import (
    SEGMENT_TYPE,
    SuffixAutomaton,
    build_automaton,
    find_anchor_segments,
    merge_spans,
)
from lotledger.llm.batches import batch_udf
from lotledger.llm.budget import build_budget_filter
from lotledger.llm.frames import (
    WHITESPACE,
    read_table,
    row_key,
    store,
    text_or_empty,
    unique_column_name,
)
from lotledger.operators.frames import ensure_min_partitions
from lotledger.operators.skew import lookup_join, get_shuffle_parallelism

_ROW_KEY_COLS = ["id_hash", "text_hash"]
_PASSAGE_KEY_COLS = ["anchor", "content"]
_SPAN_TYPE = pa.struct([("start", pa.int32()), ("stop", pa.int32())])
_REMOVAL_RESULT_TYPE = pa.struct(
    [
        ("kept", pa.string()),
        ("n_words", pa.int64()),
        ("n_removed", pa.int64()),
        ("removed_spans", pa.list_(_SPAN_TYPE)),
    ]
)
_SPACED_WORD = re.compile(rb"\S+\s*")


@dataclass(frozen=True)
class Sharding:
    """Settings for sharding the reference. They never affect the result.

    An automaton uses about 400 bytes of task memory per word.
    """

    shard_words: int = 50_000
    broadcast_words: int = 250_000


def remove_repeated_substrings(
    docs: DataFrame,
    window: int = 35,
    id_col: str = "doc_id",
    text_col: str = "text",
    sharding: Sharding = Sharding(),
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once in ``docs``.

    All occurrences are removed, including repeats within a document, and windows are evaluated on
    the original input. Each word is removed with its trailing whitespace. Adds or replaces the
    columns ``n_words`` (before removal), ``n_removed`` and ``removed_spans`` (word ranges).

    All rows are preserved. A text without repeats is unchanged, so NULL stays NULL and has no
    words. Duplicate rows count as repeats, and ids may be NULL or non-unique. Texts of any length
    are processed in full, and empty input produces empty output.
    """
    if window < 1:
        raise ValueError("A window holds at least one word.")
    key_exprs = row_key(id_col, text_col)
    texts = docs.select(*key_exprs, text_or_empty(text_col), lit(1).cast("long"))
    texts = texts.toDF(*_ROW_KEY_COLS, "text", "copies")
    candidates, reference = _build_reference(texts, window, gram=ceil(window / 3))

    budget = sharding.broadcast_words
    is_broadcast, num_words = build_budget_filter(
        reference, "uses", "anchor", col("size"), budget
    )
    shard = pmod(xxhash64("anchor"), num_words // sharding.shard_words + 1).alias(
        "shard"
    )
    automata = _broadcast_automata(
        reference.filter(is_broadcast).select(shard, "text", "copies")
    )
    pending_spans = candidates.filter(is_broadcast).select(
        *_ROW_KEY_COLS, "start", "stop", shard
    )
    matched_spans = _find_repeated_spans(
        candidates.filter(~is_broadcast),
        reference.filter(~is_broadcast),
        window,
        sharding,
    )

    temp_cols = [unique_column_name(docs, name) for name in (*_ROW_KEY_COLS, "work")]
    spans_by_row = (
        pending_spans.unionByName(matched_spans, allowMissingColumns=True)
        .groupBy(*_ROW_KEY_COLS)
        .agg(collect_set(struct("start", "stop", "shard")))
        .toDF(*temp_cols)
    )
    # With both sides read from files, AQE splits the skewed partition of a heavily duplicated row.
    join_condition = [expr == col(name) for expr, name in zip(key_exprs, temp_cols)]
    joined = docs.join(store(spans_by_row, "spans"), join_condition, "left")
    work_col = col(temp_cols[-1])
    joined = joined.withColumn(
        temp_cols[-1],
        _remove_spans(text_or_empty(text_col), work_col, automata, window),
    )
    removal_stats = {name: work_col[name] for name in _REMOVAL_RESULT_TYPE.names[1:]}
    return joined.withColumns(
        {text_col: coalesce(work_col["kept"], text_col), **removal_stats}
    ).drop(*temp_cols)


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated 35-word windows, and hash the remaining words."""
    docs = ensure_min_partitions(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    irregular_whitespace = rf"[\x09-\x0D][{WHITESPACE}]*| [{WHITESPACE}]+"
    normalized_text = trim(
        regexp_replace(text_or_empty("text"), irregular_whitespace, " ")
    )
    return remove_repeated_substrings(docs).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def _build_reference(
    texts: DataFrame, window: int, gram: int
) -> tuple[DataFrame, DataFrame]:
    """Return the segments whose anchor has multiple ``uses``, and the distinct ones with text."""

    def segment_batch(batch: pa.Array) -> pa.Array:
        return find_anchor_segments(batch.cast(pa.binary()).to_pylist(), window, gram)

    segments_col = batch_udf(lambda: segment_batch, pa.list_(SEGMENT_TYPE))("text")
    segments = texts.withColumn("found", segments_col).select(
        *_ROW_KEY_COLS, "copies", inline("found")
    )
    segments = store(segments, "stretches")
    repeated_anchors = (
        segments.groupBy("anchor").agg(F.sum("copies").alias("uses")).filter("uses > 1")
    )
    # Materialize separately so that AQE can split the skewed partition of a hot anchor.
    candidates = store(
        segments.join(store(repeated_anchors, "anchors"), "anchor"), "candidates"
    )

    distinct_segments = candidates.groupBy(*_PASSAGE_KEY_COLS, "uses").agg(
        F.sum("copies").alias("copies"),
        F.min(struct(*_ROW_KEY_COLS, "start", "stop")).alias("first"),
    )
    segment_struct = struct(
        *_PASSAGE_KEY_COLS, "uses", "copies", "first.start", "first.stop"
    )
    by_text = distinct_segments.groupBy(
        *(col("first")[name].alias(name) for name in _ROW_KEY_COLS)
    )
    reference = (
        texts.select(*_ROW_KEY_COLS, "text")
        .dropDuplicates(_ROW_KEY_COLS)
        .join(by_text.agg(collect_list(segment_struct).alias("wanted")), _ROW_KEY_COLS)
        .select(
            "wanted",
            regexp_extract_all("text", lit(f"[^{WHITESPACE}]+"), 0).alias("words"),
        )
        .select("words", inline("wanted"))
        .selectExpr(
            *_PASSAGE_KEY_COLS,
            "uses",
            "copies",
            "stop - start AS size",
            "array_join(slice(words, start + 1, stop - start), ' ') AS text",
        )
    )
    return candidates, store(reference, "reference")


def _build_shard_automaton(shard: pa.Table) -> SuffixAutomaton:
    texts = shard["text"].cast(pa.binary()).to_pylist()
    return build_automaton(zip(texts, shard["copies"].to_pylist()))


def _broadcast_automata(reference: DataFrame) -> Broadcast:
    """Build the automata on the executors and broadcast them as bytes, keyed by shard id."""

    def build_serialized(shard: pa.Table) -> pa.Table:
        serialized = cloudpickle.dumps(tuple(_build_shard_automaton(shard)))
        return pa.table({"shard": shard["shard"][:1], "automaton": [serialized]})

    automata_df = reference.groupBy("shard").applyInArrow(
        build_serialized, "shard long, automaton binary"
    )
    return reference.sparkSession.sparkContext.broadcast(dict(automata_df.collect()))


def _find_repeated_spans(
    candidates: DataFrame,
    reference: DataFrame,
    window: int,
    sharding: Sharding,
    may_be_crowded: bool = True,
) -> DataFrame:
    """Return the repeated word ranges in the candidates' texts as (key, start, stop) rows."""

    def match_shard(shard: pa.Table) -> pa.Table:
        automaton = _build_shard_automaton(shard)
        texts = shard["text"].cast(pa.binary()).to_pylist()
        spans = [automaton.repeated_spans(text.split(), window) for text in texts]
        result = shard.select(_PASSAGE_KEY_COLS).append_column(
            "spans", pa.array(spans, pa.list_(_SPAN_TYPE))
        )
        return result.filter([bool(ranges) for ranges in spans])

    anchor_sizes = reference.groupBy("anchor").agg(F.sum("size").alias("load"))
    total_words, max_anchor_words = anchor_sizes.agg(
        F.sum("load"), F.max("load")
    ).first()
    if not total_words:
        return candidates.select(*_ROW_KEY_COLS, "start", "stop").limit(0)
    skewed_matches = None
    if may_be_crowded and max_anchor_words > sharding.shard_words:
        skewed_anchors = store(
            anchor_sizes.filter(col("load") > sharding.shard_words), "crowded"
        )
        passages = lookup_join(reference, skewed_anchors, ["anchor"], "left_semi")
        passages = passages.select(*_PASSAGE_KEY_COLS, "text", "copies").toDF(
            *_ROW_KEY_COLS, "text", "copies"
        )
        by_window = _build_reference(store(passages, "passages"), window, gram=window)
        skewed_matches = _find_repeated_spans(
            *by_window, window, sharding, may_be_crowded=False
        )
        skewed_matches = skewed_matches.groupBy(*_ROW_KEY_COLS).agg(
            collect_list(struct("start", "stop"))
        )
        reference = lookup_join(reference, skewed_anchors, ["anchor"], "left_anti")

    num_partitions = get_shuffle_parallelism(reference.sparkSession)
    num_shards = max(ceil(total_words / sharding.shard_words), 4 * num_partitions)
    schema = "anchor long, content long, spans array<struct<start: int, stop: int>>"
    matches = (
        reference.select(*_PASSAGE_KEY_COLS, "text", "copies")
        .withColumn("shard", pmod(xxhash64("anchor"), num_shards))
        # Pin the partition count: building automata costs far more than the data size suggests.
        .repartition(num_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(match_shard, schema)
    )
    matches = store(
        matches if skewed_matches is None else matches.union(skewed_matches), "matches"
    )
    return (
        candidates.select(
            *_ROW_KEY_COLS, *_PASSAGE_KEY_COLS, col("start").alias("base")
        )
        .join(matches, _PASSAGE_KEY_COLS)
        .select(*_ROW_KEY_COLS, "base", inline("spans"))
        .selectExpr(*_ROW_KEY_COLS, "base + start AS start", "base + stop AS stop")
    )


def _remove_spans(
    text: Column, spans: Column, automata: Broadcast, window: int
) -> Column:
    """Remove repeated word ranges from ``text``.

    Spans with a shard id are first matched against that shard's broadcast automaton. The others
    are already known to be repeats.
    """

    def init_task():
        automata_by_shard = {
            n: SuffixAutomaton(*cloudpickle.loads(blob))
            for n, blob in automata.value.items()
        }

        def process_batch(texts: pa.Array, ranges: pa.Array) -> pa.Array:
            rows = zip(texts.cast(pa.binary()).to_pylist(), ranges.to_pylist())
            return pa.array(
                [
                    _remove_spans_from_text(*row, automata_by_shard, window)
                    for row in rows
                ],
                _REMOVAL_RESULT_TYPE,
            )

        return process_batch

    return batch_udf(init_task, _REMOVAL_RESULT_TYPE)(text, spans)


def _remove_spans_from_text(
    text: bytes,
    ranges: list[dict] | None,
    automata: dict[int, SuffixAutomaton],
    window: int,
) -> tuple:
    words, spans = text.split(), []
    for start, stop, shard in map(dict.values, ranges or ()):
        if shard is None:
            spans.append((start, stop))
        else:
            matches = automata[shard].repeated_spans(words[start:stop], window)
            spans += [
                (start + rel_start, start + rel_stop) for rel_start, rel_stop in matches
            ]
    if not spans:
        return None, len(words), 0, []
    spans = merge_spans(sorted(spans))
    spaced_words = _SPACED_WORD.findall(text)
    bounds = [0, *(bound for span in spans for bound in span), len(words)]
    retained = [
        b"".join(spaced_words[start:stop])
        for start, stop in zip(bounds[::2], bounds[1::2])
    ]
    indent = text[: len(text) - len(text.lstrip())]
    return (
        indent + b"".join(retained),
        len(words),
        sum(stop - start for start, stop in spans),
        spans,
    )
