"""Compare each deterministic job with its reference SQL query run in DuckDB."""

import pytest

from lotledger.plans import (
    backlog,
    backlog_sql,
    currencies,
    currencies_sql,
    dumps,
    dumps_sql,
    identity,
    identity_sql,
    ingest,
    ingest_sql,
    maintenance,
    maintenance_sql,
    market,
    market_sql,
    match_audit,
    match_audit_sql,
    merge,
    merge_audit,
    merge_audit_sql,
    merge_sql,
    profiling,
    profiling_sql,
    sale_dates,
    sale_dates_sql,
    sync,
    sync_sql,
    valuation,
    valuation_sql,
)
from lotledger.settings import MAX_ROWS_PER_KEY, settings
from lotledger.streaming import (
    loading,
    loading_sql,
    lots,
    lots_sql,
    monitoring,
    monitoring_sql,
)
from tests.support import to_multiset, run_sql

SQL_BY_JOB = {
    sync.sync_auction_records: sync_sql.SYNCED_TARGET,
    sync.sync_strict_abort: sync_sql.STRICT_RUN_OUTCOME,
    sync.sync_rerun_growth: sync_sql.RERUN_GROWTH,
    sync.sync_resume_after_stop: sync_sql.SYNCED_TARGET,
    sync.sync_from_saved_offsets: sync_sql.INCREMENTALLY_SYNCED_TARGET,
    sync.sync_latest_scrapes: sync_sql.TARGET_WITH_LATEST_SCRAPES,
    backlog.consumer_lag: backlog_sql.CONSUMER_LAG_BY_PARTITION,
    backlog.message_lateness: backlog_sql.LATENESS_BY_PARTITION,
    ingest.normalize_auction_records: ingest_sql.NORMALIZED_RECORDS,
    ingest.quarantine_bad_messages: ingest_sql.BAD_MESSAGES,
    ingest.replay_quarantined_messages: ingest_sql.RECOVERED_RECORDS,
    ingest.filter_message_keys: ingest_sql.DECODED_LOT_MESSAGES,
    ingest.decode_payload_fields: ingest_sql.PAYLOAD_FIELDS,
    ingest.payload_schema_drift: ingest_sql.FIELD_HISTORY,
    dumps.rebuild_from_provider_dumps: dumps_sql.REBUILT_TARGET,
    dumps.conform_provider_union: dumps_sql.CONFORMED_LISTINGS,
    dumps.normalize_prices: dumps_sql.RELABELLED_PRICES,
    dumps.extract_lot_digits: dumps_sql.LOT_DIGITS,
    dumps.normalize_sale_dates: dumps_sql.SALE_DATES,
    dumps.normalize_dimensions: dumps_sql.METRIC_SIZES,
    dumps.parse_price_amounts: dumps_sql.PRICE_AMOUNTS,
    dumps.price_relabel_audit: dumps_sql.RELABEL_ERRORS,
    dumps.parse_size_measurements: dumps_sql.STATED_SIZES,
    dumps.size_misread_audit: dumps_sql.SIZE_PARSING_AUDIT,
    dumps.lot_number_collisions: dumps_sql.LOT_LABEL_COLLISIONS,
    dumps.provider_overlap: dumps_sql.PROVIDER_OVERLAP,
    merge.upsert_merge: merge_sql.MERGED_TARGET,
    merge.match_records: merge_sql.MATCHING_PAIRS,
    merge.apply_survivorship: merge_sql.MERGED_PAIRS,
    merge.delete_matched: merge_sql.UNMATCHED_TARGET,
    merge.unmatched_incoming: merge_sql.UNMATCHED_STAGED,
    merge.upsert_real_nulls: merge_sql.MERGED_WITH_SQL_NULLS,
    merge.upsert_without_fanout: merge_sql.MERGED_WITH_BEST_MATCH,
    merge.upsert_relaxed_match: merge_sql.MERGED_BY_RELAXED_RULE,
    merge.target_version_diff: merge_sql.VERSION_DIFF,
    merge_audit.merge_dry_run: merge_audit_sql.PLANNED_ACTIONS,
    merge_audit.merge_change_feed: merge_audit_sql.CHANGED_VALUES,
    merge_audit.merge_value_loss: merge_audit_sql.COLUMN_CHANGE_COUNTS,
    merge_audit.reconcile_topic_with_target: merge_audit_sql.TARGET_LAG,
    match_audit.ambiguous_matches: match_audit_sql.FAN_OUT_KEYS,
    match_audit.near_miss_pairs: match_audit_sql.NAME_MISMATCHES,
    match_audit.date_shifted_matches: match_audit_sql.NEAR_DATE_MATCHES,
    match_audit.match_key_skew: match_audit_sql.TOP_KEYS_BY_PAIR_COUNT,
    match_audit.match_rule_quality: match_audit_sql.RULE_SCORES,
    maintenance.validate_target_records: maintenance_sql.VIOLATIONS,
    maintenance.repair_legacy_records: maintenance_sql.REPAIRED_RECORDS,
    maintenance.repair_artist_ids: maintenance_sql.RECORDS_WITH_NEW_ARTIST_ID,
    maintenance.compact_target_duplicates: maintenance_sql.DISTINCT_RECORDS,
    maintenance.consolidate_duplicate_lots: maintenance_sql.DEDUPLICATED_MATCHES,
    profiling.priced_lot_share: profiling_sql.PRICED_SHARE,
    profiling.record_completeness: profiling_sql.MISSING_VALUES,
    profiling.approx_hot_message_keys: profiling_sql.FREQUENT_KEYS,
    identity.artist_id_crosswalk: identity_sql.CROSSWALK,
    identity.artist_identity_groups: identity_sql.ARTIST_GROUPS,
    identity.organization_alias_groups: identity_sql.HOUSE_ALIASES,
    identity.organization_name_containment: identity_sql.NESTED_HOUSE_NAMES,
    identity.similar_title_pairs: identity_sql.SIMILAR_TITLES,
    market.publish_typed_records: market_sql.TYPED_RECORDS,
    market.dimensions_in_centimetres: market_sql.NUMERIC_SIZES,
    market.lot_price_history: market_sql.PRICE_HISTORY,
    market.artist_year_results: market_sql.YEARLY_RESULTS,
    market.house_year_results: market_sql.HOUSE_RESULTS,
    market.repeat_sales: market_sql.RESALES,
    valuation.comparable_sales: valuation_sql.COMPARABLES,
    currencies.convert_prices_to_usd: currencies_sql.DOLLAR_PRICES,
    sale_dates.fill_missing_sale_dates: sale_dates_sql.UNDATED_RECORDS,
    loading.stream_normalize_records: loading_sql.DELIVERED_RECORDS,
    loading.stream_upsert_merge: loading_sql.MONTHLY_MERGED_TARGET,
    monitoring.stream_ingest_health: monitoring_sql.HOURLY_HEALTH,
    monitoring.stream_crawl_sessions: monitoring_sql.CRAWL_SESSIONS,
    lots.stream_new_lot_alerts: lots_sql.NEW_LOT_ALERTS,
    lots.stream_cross_provider_pairs: lots_sql.PROVIDER_PAIRS,
    lots.stream_lot_survivors: lots_sql.LOT_SURVIVORS,
}

# Jobs that each use their own combination of the hot-key operators.
SKEW_SENSITIVE = [
    backlog.message_lateness,
    merge.upsert_without_fanout,
    merge_audit.merge_dry_run,
    merge_audit.merge_change_feed,
    merge_audit.merge_value_loss,
    merge_audit.reconcile_topic_with_target,
    match_audit.ambiguous_matches,
    match_audit.near_miss_pairs,
    match_audit.date_shifted_matches,
    maintenance.repair_artist_ids,
    maintenance.consolidate_duplicate_lots,
    identity.organization_alias_groups,
    identity.organization_name_containment,
    market.lot_price_history,
    market.artist_year_results,
    valuation.comparable_sales,
    currencies.convert_prices_to_usd,
    sale_dates.fill_missing_sale_dates,
    lots.stream_cross_provider_pairs,
]


def assert_same_as_sql(spark, job, data_dir):
    actual = job(spark, data_dir).toArrow()
    expected = run_sql(SQL_BY_JOB[job], data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert to_multiset(actual) == to_multiset(expected)


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_matches_sql_on_sample_tables(spark, sample_dir, job):
    assert_same_as_sql(spark, job, sample_dir)


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_matches_sql_on_edge_case_tables_in_non_utc_time_zone(spark, odd_dir, job):
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        assert_same_as_sql(spark, job, odd_dir)


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_matches_sql_on_empty_tables(spark, empty_dir, job):
    assert_same_as_sql(spark, job, empty_dir)


@pytest.mark.parametrize("job", SKEW_SENSITIVE)
def test_matches_sql_with_hot_keys(spark, odd_dir, job):
    with settings(spark, {MAX_ROWS_PER_KEY: "2"}):
        assert_same_as_sql(spark, job, odd_dir)
