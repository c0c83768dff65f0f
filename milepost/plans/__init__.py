"""Named queries over a data directory.

A plan takes ``(spark, data_dir)`` and returns a DataFrame. Plans that persist output write to
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

If a plan's result can be expressed exactly in SQL, a ``<NAME>_SQL`` constant next to it holds the equivalent
DuckDB query, over views named after the input tables. The tests compare the two results.
"""

from milepost.plans import (
    dashboard,
    datasets,
    maintenance,
    maps,
    models,
    quality,
    repairs,
    reports,
    runs,
    statistics,
    streams,
    uploads,
)

_ALL_PLANS = (
    datasets.master_clean,
    datasets.ml_ready,
    datasets.state_hotspots,
    datasets.rush_hour_impact,
    datasets.weather_impact,
    datasets.traffic_signals_analysis,
    datasets.slowest_cities_to_clear,
    datasets.publish_datasets,
    datasets.csv_round_trip,
    reports.top_cities_by_count,
    reports.count_by_day_name,
    reports.most_dangerous_states,
    reports.severity_by_visibility,
    reports.monthly_trend,
    reports.ad_hoc_sql_report,
    runs.batch_run,
    runs.refresh_on_arrival,
    runs.upload_to_model,
    runs.clean_export,
    runs.master_history,
    uploads.csv_ingest,
    uploads.csv_rejected_lines,
    uploads.csv_header_check,
    uploads.csv_schema_inference,
    uploads.drop_and_rename,
    uploads.upload_run_status,
    quality.profile_raw,
    quality.profile_master,
    quality.approx_distinct_profile,
    quality.validate_incidents,
    quality.stage_counts,
    quality.duplicate_groups,
    quality.incomplete_rows,
    quality.fill_audit,
    quality.reporting_delay,
    repairs.weather_gap_fill,
    repairs.zone_aware_duration,
    repairs.city_spelling_variants,
    repairs.cross_source_matches,
    repairs.duplicate_report_clusters,
    dashboard.city_inefficiency,
    dashboard.day_hour_heatmap,
    dashboard.day_hour_matrix,
    dashboard.weather_by_severity,
    dashboard.infrastructure_audit,
    dashboard.road_feature_impact,
    dashboard.dashboard_cube,
    dashboard.place_rollup,
    dashboard.dashboard_refresh,
    maps.geo_risk_grid,
    maps.geo_zoom_levels,
    maps.hotspot_regions,
    maps.hotspot_centres,
    maps.approx_frequent_spots,
    maps.map_point_sample,
    statistics.top_cities_per_state,
    statistics.state_monthly_trend,
    statistics.surge_days,
    statistics.severe_condition_patterns,
    statistics.clearance_percentiles,
    statistics.approx_clearance_quantiles,
    statistics.severity_correlations,
    statistics.peak_open_incidents,
    statistics.city_severe_share,
    statistics.road_feature_risk,
    maintenance.partitioned_master,
    maintenance.merge_new_deliveries,
    maintenance.upsert_corrections,
    maintenance.backfill_touched_months,
    maintenance.incremental_city_summary,
    streams.arrival_triggers,
    streams.stream_master_clean,
    streams.stream_summaries,
    streams.stream_daily_counts,
    streams.stream_delivery_counts,
    streams.stream_bounded_dedup,
    streams.stream_severity_scoring,
    models.class_distribution,
    models.feature_encoding,
    models.baseline_metrics,
    models.severity_model_search,
    models.severity_predictions,
    models.severity_evaluation,
    models.balanced_severity_model,
    models.severity_error_slices,
    models.severity_calibration,
    models.severe_alert_thresholds,
    models.feature_importance,
    models.score_deliveries,
    models.feature_drift,
    models.best_model_report,
    models.clearance_time_model,
)
PLANS = {plan.__name__: plan for plan in _ALL_PLANS}
