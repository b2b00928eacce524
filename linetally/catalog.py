"""Registry of named CLI queries. Each takes a SparkSession and the input data directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from linetally.models import (
    churn,
    file_direction,
    forecast,
    imputation,
    segments,
    speed_periods,
    speed_regression,
    unusual_records,
)
from linetally.plans import (
    active_services,
    backfill,
    cleansing,
    current_records,
    delivery,
    erasure,
    panel,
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
    drift,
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

QUERIES: dict[str, Callable[..., DataFrame]] = {
    query.__name__: query
    for query in (
        active_services.approx_active_services,
        aliases.service_alias_groups,
        backfill.summary_backfill,
        billing.service_monthly_usage,
        billing.service_p95_load,
        busy_hours.busy_hour_contribution,
        busy_hours.daily_busy_hour,
        cap_alerts.stream_usage_cap_alerts,
        churn.service_churn_scores,
        cleansing.usage_history_cleanse,
        collectors.collector_file_gaps,
        current_records.current_records_upsert,
        daily_summary.dl_daily_summary,
        daily_summary.period_summary_rollup,
        daily_summary.ul_daily_summary,
        daily_summary.ul_dl_daily_report,
        dedup.stream_record_dedup,
        delivery.archived_lines,
        delivery.delivery_run,
        delivery.delivery_run_restart,
        delivery.quarantined_lines,
        drift.file_drift_report,
        erasure.departed_service_erasure,
        feed_quality.feed_gap_calendar,
        feed_quality.late_record_report,
        feed_quality.measure_quality_profile,
        file_checks.duplicate_files,
        file_checks.file_validation_report,
        file_direction.file_direction_check,
        forecast.hourly_forecast_errors,
        forecast.hourly_traffic_forecast,
        heavy_services.approx_heavy_services,
        heavy_services.top_services_per_day,
        heavy_services.traffic_concentration,
        hourly_traffic.approx_hourly_percentiles,
        hourly_traffic.hourly_traffic_anomalies,
        hourly_traffic.hourly_traffic_series,
        hourly_traffic.weekday_hour_profile,
        imputation.missing_volume_imputation,
        landing.delivery_gate,
        landing.landing_manifest,
        landing.pending_files,
        landing_watch.stream_landing_watch,
        live_summary.stream_daily_summary,
        matching.stream_ul_dl_match,
        panel.service_panel_sample,
        publishing.summary_preview,
        publishing.summary_text_export,
        reconciliation.customer_count_audit,
        reconciliation.summary_restatement,
        reconciliation.ul_dl_unmatched_services,
        record_load.dl_records,
        record_load.rejected_lines,
        record_load.ul_records,
        record_load.usage_records_load,
        recovery.quarantine_replay,
        running_summary.summary_incremental_merge,
        segments.usage_profile_clusters,
        service_faults.peak_slowdown_streaks,
        service_faults.service_idle_periods,
        service_faults.service_usage_spikes,
        service_faults.stuck_counter_runs,
        speed_periods.service_speed_periods,
        speed_regression.peak_speed_regression,
        speeds.daily_speed_percentiles,
        speeds.service_clipped_speed,
        speeds.speed_band_distribution,
        spellings.misspelled_dates,
        spellings.service_id_variants,
        spells.stream_service_spells,
        trends.rolling_traffic_trend,
        trends.weekly_service_movement,
        unusual_records.unusual_record_scores,
        warehouse.delivery_warehouse_run,
        warehouse.summary_warehouse_load,
    )
}
