"""Lot-level streaming jobs: new-lot alerts, cross-provider matching and record survivorship."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    expr,
    max_by,
    min_by,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import (
    BinaryType,
    LongType,
    StructField,
    StructType,
    TimestampType,
)

from lotledger.functions.dates import HOUR_MICROS, epoch_period_index
from lotledger.functions.text import all_known, fingerprint, word_set
from lotledger.operators.frames import ensure_min_partitions
from lotledger.operators.matching import (
    STRICT_RULE,
    MatchRule,
    match_join,
    find_unmatched_staged,
)
from lotledger.operators.normalize import normalize_messages
from lotledger.operators.pruning import (
    SALE_ORDER,
    cluster_by_sale,
    build_sale_date_filter,
    prune_by_batch_keys,
)
from lotledger.providers import MUTUALART, PREFERRED_SOURCE, PROVIDER_NAMES
from lotledger.schema import (
    DELIVERED_RECORD_SCHEMA,
    HOUSE,
    MATCH_COLUMNS,
    MATCH_KEYS,
    MATCH_TEXT_COLUMNS,
    RECORD_COLUMNS,
    RECORD_SCHEMA,
    string_fields,
)
from lotledger.session import materialize
from lotledger.sources.dataset import Dataset
from lotledger.sources.tables import VersionedTable, create_scratch_table, store
from lotledger.streaming.runner import replay
from lotledger.streaming.sinks import (
    append_batch_idempotently,
    get_latest_rows,
    is_batch_committed,
    write_updates,
)


def _delivered_fields(*names: str) -> list[StructField]:
    return [DELIVERED_RECORD_SCHEMA[name] for name in ("msg_id", "msg_time", *names)]


ALERT_SCHEMA = StructType(
    _delivered_fields("record_source", *MATCH_KEYS, "title", *MATCH_TEXT_COLUMNS)
)

MENTION_SCHEMA = StructType(
    [
        *_delivered_fields("record_source", *MATCH_KEYS, HOUSE),
        StructField("week", LongType()),
    ]
)

PAIR_SCHEMA = StructType(
    [
        *(StructField(f"{name}_msg_id", LongType()) for name in PROVIDER_NAMES),
        *(StructField(f"{name}_time", TimestampType()) for name in PROVIDER_NAMES),
        *string_fields(MATCH_KEYS),
    ]
)

SURVIVOR_SCHEMA = StructType(
    [
        StructField("lot_id", BinaryType()),
        StructField("msg_id", LongType()),
        *RECORD_SCHEMA,
        StructField("messages", LongType()),
    ]
)
_SURVIVOR_KEY = ("lot_id",)

WEEK_MICROS = 168 * HOUR_MICROS

_LOT_AND_WEEK_RULE = MatchRule(
    keys=(*MATCH_KEYS, "week", "is_mutualart"), texts=(HOUSE,), either_way=True
)


def known_lots(target: DataFrame) -> DataFrame:
    """Scan the target once and store its distinct match column values, clustered by sale."""
    distinct_df = materialize(target.select(*MATCH_COLUMNS).dropna().distinct())
    return store(
        cluster_by_sale(distinct_df).sortWithinPartitions(*SALE_ORDER), "known_lots"
    )


def alert_new_lots(
    messages: DataFrame, target: DataFrame, alerts: VersionedTable
) -> DataStreamWriter:
    """Append an alert for each message whose record has no match in ``target``.

    Each micro-batch scans ``target`` once, filtered to the batch's sale dates. For a large table,
    pass the output of :func:`known_lots` so the scan can skip most files.
    """

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        records_df = materialize(
            normalize_messages(ensure_min_partitions(batch_df)).select(
                ALERT_SCHEMA.names
            )
        )
        filtered_target_df = target.filter(build_sale_date_filter(records_df)).select(
            *MATCH_COLUMNS
        )
        candidates_df = materialize(
            prune_by_batch_keys(filtered_target_df, records_df, STRICT_RULE.key_hash())
        )
        append_batch_idempotently(
            alerts,
            batch_id,
            [alerts.write(find_unmatched_staged(candidates_df, records_df))],
        )

    return messages.writeStream.foreachBatch(write_alerts)


def pair_providers(
    messages: DataFrame, mentions: VersionedTable, pairs: VersionedTable
) -> DataStreamWriter:
    """Append each cross-provider pair of messages for the same lot, sent at most a week apart.

    A stream-stream join could not evict state without dropping late messages, and would send a
    skewed lot to a single task. Instead, message history is stored in ``mentions``, partitioned by
    week, and each micro-batch reads only the partitions for its own and adjacent weeks.
    """

    def write_by_week(df: DataFrame) -> list[str]:
        return [
            *mentions.write_split(df.withColumn("in_week", df.week), "in_week").values()
        ]

    def write_pairs(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(mentions, batch_id):
            return
        records_df = normalize_messages(ensure_min_partitions(batch_df)).filter(
            all_known(*MATCH_KEYS)
        )
        with_week_df = records_df.withColumn(
            "week", epoch_period_index("msg_time", WEEK_MICROS)
        )
        batch_paths = write_by_week(
            with_week_df.dropna(subset="week").select(MENTION_SCHEMA.names)
        )
        weeks = {
            _parse_week_partition(path) + offset
            for path in batch_paths
            for offset in (-1, 0, 1)
        }
        history_paths = [
            path
            for path in mentions.version().paths
            if _parse_week_partition(path) in weeks
        ]
        new_pairs_df = _new_pairs(
            mentions.read_paths(history_paths), mentions.read_paths(batch_paths)
        )
        append_batch_idempotently(pairs, batch_id, [pairs.write(new_pairs_df)])
        append_batch_idempotently(mentions, batch_id, batch_paths, write_by_week)

    return messages.writeStream.foreachBatch(write_pairs)


def _parse_week_partition(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def _new_pairs(earlier: DataFrame, arrived: DataFrame) -> DataFrame:
    """Return the pairs with at least one message from the current batch, without duplicates."""
    is_mutualart = col("record_source") == MUTUALART.name
    pruned_history_df = prune_by_batch_keys(earlier, arrived, STRICT_RULE.key_hash())
    # Match pairs within the batch from the artsy side only, so they are not emitted twice.
    candidates_df = pruned_history_df.union(arrived.filter(is_mutualart))
    probe_df = arrived.withColumn("week", expr("explode(sequence(week - 1, week + 1))"))
    matched_df = match_join(
        candidates_df.withColumn("is_mutualart", is_mutualart),
        probe_df.withColumn("is_mutualart", ~is_mutualart),
        rule=_LOT_AND_WEEK_RULE,
    )
    time_diff_micros = F.abs(
        unix_micros("target_msg_time") - unix_micros("staged_msg_time")
    )
    return matched_df.filter(time_diff_micros <= WEEK_MICROS).selectExpr(
        *(
            f"if(target_record_source = '{provider}', target_{name}, staged_{name})"
            f" AS {provider}_{alias}"
            for name, alias in (("msg_id", "msg_id"), ("msg_time", "time"))
            for provider in PROVIDER_NAMES
        ),
        *(f"target_{name} AS {name}" for name in MATCH_KEYS),
    )


def track_survivors(messages: DataFrame, survivors: VersionedTable) -> DataStreamWriter:
    """Maintain each lot's surviving record, as if its messages were merged in event-time order.

    The survivor is the earliest record from the preferred source, or else the latest record, with
    the edition taken from the lot's earliest record. Using min and max aggregates makes the result
    independent of arrival order and lets skewed lots be partially aggregated before the shuffle.
    """
    is_preferred = col("record_source") == PREFERRED_SOURCE
    order_keys = (unix_micros("msg_time"), col("msg_id"))
    priority = struct(
        is_preferred,
        *(when(is_preferred, bitwise_not(key)).otherwise(key) for key in order_keys),
    )
    lots_df = (
        normalize_messages(messages)
        .groupBy(
            fingerprint(*MATCH_KEYS, *map(word_set, MATCH_TEXT_COLUMNS)).alias("lot_id")
        )
        .agg(
            max_by(struct("msg_id", *RECORD_COLUMNS), priority).alias("survivor"),
            min_by("edition", struct(*order_keys)).alias("first_edition"),
            count("*").alias("messages"),
        )
        .select("*", "survivor.*")
        .withColumn("edition", col("first_edition"))
    )
    return write_updates(
        lots_df.select(SURVIVOR_SCHEMA.names), survivors, _SURVIVOR_KEY
    )


def get_current_survivors(survivors: VersionedTable) -> DataFrame:
    """Return each lot's current record from the table written by :func:`track_survivors`."""
    return get_latest_rows(survivors.read(), _SURVIVOR_KEY).drop("lot_id")


def stream_new_lot_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and flag each message whose lot is missing from the target table."""
    dataset = Dataset(spark, data_dir)
    alerts = create_scratch_table(spark, "new_lot_alerts", ALERT_SCHEMA)
    job = partial(alert_new_lots, target=known_lots(dataset.target()), alerts=alerts)
    replay(dataset, job)
    return alerts.read()


def stream_cross_provider_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and pair each lot's messages across providers, at most a week apart."""
    mentions = create_scratch_table(spark, "lot_mentions", MENTION_SCHEMA)
    pairs = create_scratch_table(spark, "provider_pairs", PAIR_SCHEMA)
    job = partial(pair_providers, mentions=mentions, pairs=pairs)
    replay(Dataset(spark, data_dir), job)
    return pairs.read()


def stream_lot_survivors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and keep one surviving record per lot, regardless of arrival order."""
    survivors = create_scratch_table(spark, "lot_survivors", SURVIVOR_SCHEMA)
    replay(Dataset(spark, data_dir), partial(track_survivors, survivors=survivors))
    return get_current_survivors(survivors)
