"""Registry of all jobs, keyed by name."""

from loadloom.forecasting import (
    city_models,
    diagnostics,
    experiments,
    forecasts,
    next_day,
    per_area,
    scenarios,
    training,
)
from loadloom.plans import (
    almanac,
    anomalies,
    area_files,
    audits,
    balance,
    collection,
    dashboards,
    features,
    from_files,
    hourly,
    ingest,
    load_analysis,
    profiles,
    provider,
    sketches,
    skill,
    stations,
    store,
    strict_load,
    timeliness,
)
from loadloom.streaming import (
    energy,
    joined,
    lags,
    points,
    retraining,
    scoring,
    weather,
)

JOBS = {
    job.__name__: job
    for job in (
        features.features_hourly,
        features.features_hourly_v2,
        features.merge_report,
        features.feature_coverage,
        from_files.features_from_files,
        from_files.raw_tables_from_files,
        hourly.energy_hourly,
        hourly.weather_city_hourly,
        hourly.weather_mean_hourly,
        hourly.weather_wide_hourly,
        hourly.weather_gap_fill,
        hourly.load_lags_by_time,
        hourly.series_preview,
        almanac.calendar_hourly,
        almanac.daylight_hourly,
        almanac.daylight_local_hourly,
        almanac.place_sun_times,
        almanac.area_sun_times,
        ingest.energy_export_ingest,
        ingest.weather_file_audit,
        ingest.weather_tree_ingest,
        ingest.holiday_page_rows,
        ingest.holidays_clean,
        ingest.place_coordinates,
        strict_load.strict_file_load,
        collection.weather_fetch_plan,
        collection.weather_fetch_resume,
        collection.weather_collect_monthly,
        collection.weather_refresh_merge,
        collection.missing_station_months,
        profiles.energy_report,
        profiles.weather_report,
        profiles.holiday_report,
        profiles.day_length_report,
        profiles.weather_overall_statistics,
        audits.source_coverage,
        audits.unparsed_rows,
        audits.range_violations,
        audits.timestamp_alignment,
        audits.station_extent,
        audits.duplicate_hour_conflicts,
        audits.energy_gaps,
        anomalies.load_spikes,
        anomalies.stuck_sensor_runs,
        timeliness.delivery_lateness,
        timeliness.load_revisions,
        stations.station_temperature_bias,
        stations.outage_adjusted_temperature,
        stations.station_load_sensitivity,
        balance.load_duration_curve,
        balance.capture_prices,
        balance.heating_energy,
        sketches.weather_quantiles_approx,
        sketches.load_distribution_approx,
        sketches.weather_coverage_approx,
        store.store_feature_table,
        store.store_publish,
        points.store_upsert,
        store.store_inventory,
        dashboards.load_weather_series,
        dashboards.dashboard_rollups,
        dashboards.day_off_annotations,
        dashboards.daily_energy_summary,
        load_analysis.load_driver_correlations,
        load_analysis.load_driver_regression,
        load_analysis.load_profile_by_day_type,
        load_analysis.load_temperature_curve,
        load_analysis.holiday_load_effect,
        load_analysis.daylight_load_effect,
        load_analysis.load_autocorrelation,
        provider.provider_baseline,
        provider.forecast_residuals,
        provider.forecast_density,
        provider.forecast_error_breakdown,
        provider.worst_forecast_hours,
        provider.forecast_intervals,
        skill.forecast_comparison,
        skill.daily_peak_errors,
        training.training_table,
        training.feature_vectors,
        training.training_table_v2,
        training.training_report,
        training.naive_lag_baselines,
        diagnostics.feature_redundancy,
        diagnostics.feature_drift,
        forecasts.load_forecast,
        forecasts.province_temperature_model,
        forecasts.model_vs_provider,
        forecasts.recursive_day_ahead,
        experiments.lag_ablation,
        experiments.temperature_detail_ablation,
        experiments.foresight_ablation,
        experiments.feature_importance,
        experiments.boosting_curve,
        experiments.rolling_backtest,
        experiments.model_grid_search,
        per_area.per_area_forecast,
        scenarios.load_scenarios,
        city_models.city_model_from_files,
        next_day.next_day_forecast,
        energy.stream_energy_hourly,
        energy.stream_forecast_error,
        weather.stream_weather_files,
        weather.stream_weather_quality,
        weather.stream_station_uptime,
        joined.stream_load_weather_join,
        joined.features_incremental_refresh,
        lags.stream_lag_features,
        scoring.stream_model_scoring,
        retraining.continuous_retraining,
    )
}

# Import jobs read a directory of raw files instead of the standard sources.
IMPORTS = {
    job.__name__: job for job in (area_files.import_area, area_files.import_areas)
}
