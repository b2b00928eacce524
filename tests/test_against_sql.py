"""Compare each query's output with its reference SQL, executed in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from linetally.catalog import QUERIES
from linetally.plans import (
    backfill,
    current_records,
    delivery,
    erasure,
    publishing,
    record_load,
    recovery,
    running_summary,
    warehouse,
)
from linetally.reports import (
    aliases,
    billing,
    busy_hours,
    collectors,
    daily_summary,
    feed_quality,
    file_checks,
    heavy_services,
    hourly_traffic,
    landing,
    reconciliation,
    service_faults,
    speeds,
    spellings,
    trends,
)
from linetally.streaming import (
    cap_alerts,
    dedup,
    landing_watch,
    live_summary,
    matching,
    spells,
)
from tests.compare import assert_same_rows, run_sql

REFERENCE_SQL_BY_JOB = {
    aliases.service_alias_groups: aliases.SERVICE_ALIAS_GROUPS_SQL,
    backfill.summary_backfill: backfill.BACKFILLED_SUMMARY_SQL,
    billing.service_monthly_usage: billing.SERVICE_MONTHLY_USAGE_SQL,
    billing.service_p95_load: billing.SERVICE_P95_LOAD_SQL,
    busy_hours.busy_hour_contribution: busy_hours.BUSY_HOUR_CONTRIBUTION_SQL,
    busy_hours.daily_busy_hour: busy_hours.DAILY_BUSY_HOUR_SQL,
    cap_alerts.stream_usage_cap_alerts: cap_alerts.USAGE_CAP_ALERTS_SQL,
    collectors.collector_file_gaps: collectors.COLLECTOR_FILE_GAPS_SQL,
    current_records.current_records_upsert: current_records.CURRENT_RECORDS_SQL,
    daily_summary.dl_daily_summary: daily_summary.DL_DAILY_SUMMARY_SQL,
    daily_summary.period_summary_rollup: daily_summary.PERIOD_SUMMARY_ROLLUP_SQL,
    daily_summary.ul_daily_summary: daily_summary.UL_DAILY_SUMMARY_SQL,
    daily_summary.ul_dl_daily_report: daily_summary.UL_DL_DAILY_REPORT_SQL,
    dedup.stream_record_dedup: dedup.DISTINCT_RECORDS_SQL,
    delivery.archived_lines: delivery.ARCHIVED_LINES_SQL,
    delivery.delivery_run: delivery.DELIVERY_OUTCOMES_SQL,
    delivery.delivery_run_restart: delivery.DELIVERY_SUMMARIES_SQL,
    delivery.quarantined_lines: delivery.QUARANTINED_LINES_SQL,
    erasure.departed_service_erasure: erasure.ERASED_HISTORY_SQL,
    feed_quality.feed_gap_calendar: feed_quality.FEED_GAP_CALENDAR_SQL,
    feed_quality.late_record_report: feed_quality.LATE_RECORD_REPORT_SQL,
    feed_quality.measure_quality_profile: feed_quality.MEASURE_QUALITY_PROFILE_SQL,
    file_checks.duplicate_files: file_checks.DUPLICATE_FILES_SQL,
    file_checks.file_validation_report: file_checks.FILE_VALIDATION_REPORT_SQL,
    heavy_services.approx_heavy_services: heavy_services.HEAVY_SERVICES_SQL,
    heavy_services.top_services_per_day: heavy_services.TOP_SERVICES_PER_DAY_SQL,
    heavy_services.traffic_concentration: heavy_services.TRAFFIC_CONCENTRATION_SQL,
    hourly_traffic.hourly_traffic_anomalies: hourly_traffic.HOURLY_TRAFFIC_ANOMALIES_SQL,
    hourly_traffic.hourly_traffic_series: hourly_traffic.HOURLY_TRAFFIC_SERIES_SQL,
    hourly_traffic.weekday_hour_profile: hourly_traffic.WEEKDAY_HOUR_PROFILE_SQL,
    landing.delivery_gate: landing.DELIVERY_GATE_SQL,
    landing.landing_manifest: landing.LANDING_MANIFEST_SQL,
    landing.pending_files: landing.PENDING_FILES_SQL,
    landing_watch.stream_landing_watch: landing_watch.POLLED_ARRIVALS_SQL,
    live_summary.stream_daily_summary: live_summary.DAILY_SUMMARIES_SQL,
    matching.stream_ul_dl_match: matching.MATCHED_DAYS_SQL,
    publishing.summary_preview: publishing.SUMMARY_PREVIEW_SQL,
    reconciliation.customer_count_audit: reconciliation.CUSTOMER_COUNT_AUDIT_SQL,
    reconciliation.summary_restatement: reconciliation.SUMMARY_RESTATEMENT_SQL,
    reconciliation.ul_dl_unmatched_services: reconciliation.UL_DL_UNMATCHED_SERVICES_SQL,
    record_load.dl_records: record_load.DL_RECORDS_SQL,
    record_load.rejected_lines: record_load.REJECTED_LINES_SQL,
    record_load.ul_records: record_load.UL_RECORDS_SQL,
    record_load.usage_records_load: record_load.USAGE_RECORDS_SQL,
    recovery.quarantine_replay: recovery.RECOVERED_SUMMARIES_SQL,
    running_summary.summary_incremental_merge: running_summary.RUNNING_SUMMARY_SQL,
    service_faults.peak_slowdown_streaks: service_faults.PEAK_SLOWDOWN_STREAKS_SQL,
    service_faults.service_idle_periods: service_faults.SERVICE_IDLE_PERIODS_SQL,
    service_faults.service_usage_spikes: service_faults.SERVICE_USAGE_SPIKES_SQL,
    service_faults.stuck_counter_runs: service_faults.STUCK_COUNTER_RUNS_SQL,
    speeds.daily_speed_percentiles: speeds.DAILY_SPEED_PERCENTILES_SQL,
    speeds.service_clipped_speed: speeds.SERVICE_CLIPPED_SPEED_SQL,
    speeds.speed_band_distribution: speeds.SPEED_BAND_DISTRIBUTION_SQL,
    spellings.misspelled_dates: spellings.MALFORMED_DATES_SQL,
    spellings.service_id_variants: spellings.SERVICE_ID_VARIANTS_SQL,
    spells.stream_service_spells: spells.SERVICE_SPELLS_SQL,
    trends.rolling_traffic_trend: trends.ROLLING_TRAFFIC_TREND_SQL,
    trends.weekly_service_movement: trends.WEEKLY_SERVICE_MOVEMENT_SQL,
    warehouse.summary_warehouse_load: warehouse.WAREHOUSE_SQL,
}


@pytest.fixture(scope="module")
def results(request, spark, sample_dir, awkward_dir, empty_dir):
    """Run the selected tests' queries concurrently, since they are mostly idle on small tables."""
    data_dirs = {
        "sample_dir": sample_dir,
        "awkward_dir": awkward_dir,
        "empty_dir": empty_dir,
    }

    def run_query(query, folder):
        return query(spark, data_dirs[folder]).toArrow()

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [
        (test.callspec.params["query"], test.callspec.params["folder"])
        for test in selected_tests
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize("query", REFERENCE_SQL_BY_JOB)
def test_query_matches_reference_sql(request, results, query, folder):
    expected = run_sql(REFERENCE_SQL_BY_JOB[query], request.getfixturevalue(folder))
    assert expected.num_rows > 0
    assert_same_rows(results[query, folder].result(), expected)


@pytest.mark.parametrize("folder", ["empty_dir"])
@pytest.mark.parametrize("query", QUERIES.values())
def test_query_handles_empty_tables(results, query, folder):
    rows = results[query, folder].result().to_pylist()
    if query is feed_quality.feed_gap_calendar:
        assert {row["status"] for row in rows} == {"missing"}
    else:
        assert rows == []
