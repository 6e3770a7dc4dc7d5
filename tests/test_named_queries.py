"""Compare every SQL-expressible named query with its reference SQL on sample, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from matinee.plans import (
    audits,
    audits_sql,
    behaviour,
    behaviour_sql,
    daily,
    daily_sql,
    ingestion,
    ingestion_sql,
    rollups,
    rollups_sql,
    streams,
    streams_sql,
)
from tests.support import assert_results_equal, get_physical_plan, run_sql, write_tables

REFERENCE_SQL = {
    ingestion.validate_events: ingestion_sql.ELEMENT_VALIDATION_RESULTS,
    ingestion.validate_batches: ingestion_sql.REQUEST_VALIDATION_RESULTS,
    ingestion.decode_events: ingestion_sql.DECODED_MESSAGES,
    ingestion.route_log_messages: ingestion_sql.ROUTED_MESSAGES,
    ingestion.normalize_events: ingestion_sql.NORMALIZED_EVENTS,
    ingestion.avro_roundtrip: ingestion_sql.AVRO_EVENTS,
    ingestion.event_store_append: ingestion_sql.APPENDED_STORE,
    ingestion.event_store_merge_new: ingestion_sql.NEWLY_MERGED_EVENTS,
    ingestion.recover_event_times: ingestion_sql.RECOVERED_EVENTS,
    ingestion.events_on_date: ingestion_sql.EVENTS_ON_DATE,
    ingestion.lookup_event: ingestion_sql.EVENT_WITH_SMALLEST_ID,
    ingestion.lookup_events: ingestion_sql.EVENTS_WITH_RECEIPTS,
    rollups.rollup_watch_time: rollups_sql.WATCH_TIME_STATES,
    rollups.rollup_movie_views: rollups_sql.MOVIE_VIEW_STATES,
    rollups.rollup_event_counts: rollups_sql.EVENT_COUNT_STATES,
    rollups.rollup_repair: rollups_sql.METRICS_OF_STORE_AND_QUEUE,
    rollups.rollup_dau: rollups_sql.USER_STATES,
    rollups.rollup_compaction: rollups_sql.COMPACTED_STATES,
    rollups.period_metrics_from_rollups: rollups_sql.PERIOD_METRICS,
    daily.daily_metrics: daily_sql.DAILY_METRICS,
    daily.daily_active_users: daily_sql.DAILY_ACTIVE_USERS,
    daily.avg_watch_time: daily_sql.AVG_WATCH_TIME,
    daily.view_conversion: daily_sql.VIEW_CONVERSION,
    daily.top_movies: daily_sql.TOP_MOVIES,
    daily.device_metrics_cube: daily_sql.DEVICE_METRICS_CUBE,
    daily.viewer_cohort: daily_sql.VIEWER_COHORT,
    daily.retention: daily_sql.RETENTION,
    daily.retained_users: daily_sql.RETAINED_USERS,
    daily.movie_retention: daily_sql.MOVIE_RETENTION,
    daily.retention_matrix: daily_sql.RETENTION_MATRIX,
    daily.first_view_cohorts: daily_sql.FIRST_VIEW_COHORTS,
    daily.time_to_return: daily_sql.TIME_TO_RETURN,
    streams.stream_publish_requests: streams_sql.REQUEST_OUTCOMES,
    streams.stream_ingest: streams_sql.INGESTED_EVENTS,
    streams.stream_replay_dedup: streams_sql.EARLIEST_COPIES,
    streams.stream_log_to_metrics: streams_sql.METRICS_OF_MESSAGES,
    streams.stream_metrics_refresh: streams_sql.METRICS_OF_EVENT_DATES,
    streams.stream_late_events: streams_sql.DAILY_TOTALS,
    streams.stream_log_health: streams_sql.LOG_HEALTH,
    streams.stream_trending_movies: streams_sql.TRENDING_MOVIES,
    streams.stream_user_visits: streams_sql.VISITS,
    streams.stream_start_finish_match: streams_sql.START_FINISH_MATCHES,
    streams.stream_resume_positions: streams_sql.RESUME_POSITIONS,
    streams.stream_rollups: streams_sql.MERGED_STATES,
    streams.stream_hourly_active_users: streams_sql.HOURLY_ACTIVE_USERS,
    behaviour.user_timeline: behaviour_sql.USER_TIMELINE,
    behaviour.journey_transitions: behaviour_sql.JOURNEY_TRANSITIONS,
    behaviour.top_viewing_paths: behaviour_sql.TOP_VIEWING_PATHS,
    behaviour.device_handoffs: behaviour_sql.DEVICE_HANDOFFS,
    behaviour.search_to_view: behaviour_sql.SEARCH_TO_VIEW,
    behaviour.user_visits: behaviour_sql.USER_VISITS,
    behaviour.viewing_summary: behaviour_sql.VIEWING_SUMMARY,
    behaviour.viewing_funnel: behaviour_sql.VIEWING_FUNNEL,
    behaviour.pause_durations: behaviour_sql.PAUSE_DURATIONS,
    behaviour.played_seconds: behaviour_sql.PLAYED_SECONDS,
    behaviour.movie_dropoff: behaviour_sql.MOVIE_DROPOFF,
    behaviour.peak_concurrent_viewings: behaviour_sql.PEAK_CONCURRENT_VIEWINGS,
    behaviour.rolling_active_users: behaviour_sql.ROLLING_ACTIVE_USERS,
    behaviour.user_lifecycle: behaviour_sql.USER_LIFECYCLE,
    behaviour.user_profiles: behaviour_sql.USER_PROFILES,
    behaviour.movie_scorecard: behaviour_sql.MOVIE_SCORECARD,
    behaviour.top_movie_movers: behaviour_sql.TOP_MOVIE_MOVERS,
    behaviour.co_viewed_movies: behaviour_sql.CO_VIEWED_MOVIES,
    behaviour.linked_accounts: behaviour_sql.LINKED_ACCOUNTS,
    audits.receipt_reconciliation: audits_sql.RECEIPT_RECONCILIATION,
    audits.duplicate_event_ids: audits_sql.DUPLICATE_EVENT_IDS,
    audits.duplicate_impact: audits_sql.DUPLICATE_IMPACT,
    audits.resent_events: audits_sql.RESENT_EVENTS,
    audits.late_arrival_impact: audits_sql.LATE_ARRIVAL_IMPACT,
    audits.metric_revisions: audits_sql.METRIC_REVISIONS,
    audits.log_offset_audit: audits_sql.LOG_OFFSET_AUDIT,
    audits.playback_order_audit: audits_sql.PLAYBACK_ORDER_AUDIT,
    audits.implausible_watch_times: audits_sql.IMPLAUSIBLE_WATCH_TIMES,
    audits.hourly_start_anomalies: audits_sql.HOURLY_START_ANOMALIES,
    audits.request_rejections: audits_sql.REQUEST_REJECTIONS,
    audits.log_key_audit: audits_sql.LOG_KEY_AUDIT,
    audits.log_order_audit: audits_sql.LOG_ORDER_AUDIT,
    audits.log_partition_load: audits_sql.LOG_PARTITION_LOAD,
    audits.stale_metric_writes: audits_sql.STALE_METRIC_WRITES,
}

ESTIMATE_TOLERANCES = {
    rollups.rollup_dau: {"dau_estimate": 0.02},
    rollups.rollup_compaction: {"users_estimate": 0.02},
    rollups.period_metrics_from_rollups: {"active_users": 0.02},
    streams.stream_rollups: {"users_estimate": 0.02},
    streams.stream_hourly_active_users: {"users_estimate": 0.05},
}


@pytest.fixture(scope="module")
def inputs(spark, slicing_spark, data_root, odd_dir, tmp_path_factory):
    """Map each dataset to its Spark session and directory. Edge-case data runs with hot-key splitting."""
    return {
        "sample": (spark, str(data_root / "sf0.001")),
        "odd": (slicing_spark, odd_dir),
        "empty": (spark, write_tables(tmp_path_factory.mktemp("empty"), {})),
    }


@pytest.fixture(scope="module")
def results(request, inputs):
    """Run the selected test cases concurrently, since small Spark jobs spend most of their time waiting.

    Also check the physical plan of every intermediate Parquet write made by a job or stream.
    """
    original_write = DataFrameWriter.parquet

    def check_and_write(writer, path):
        assert_no_slow_operator(get_physical_plan(writer._df))
        original_write(writer, path)

    def run_query(query, data):
        result = query(*inputs[data])
        return get_physical_plan(result), result.toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        max_workers=4
    ) as pool:
        patch.setattr(DataFrameWriter, "parquet", check_and_write)
        yield {
            (case["query"], case["data"]): pool.submit(run_query, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
@pytest.mark.parametrize("data", ["sample", "odd", "empty"])
def test_query_matches_reference_sql(results, inputs, query, data):
    plan, actual = results[query, data].result()
    _, data_dir = inputs[data]
    assert_results_equal(
        actual, run_sql(REFERENCE_SQL[query], data_dir), ESTIMATE_TOLERANCES.get(query)
    )
    assert_no_slow_operator(plan)


def assert_no_slow_operator(plan):
    for slow_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert slow_operator not in plan
