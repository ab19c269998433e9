"""Catalogue of the jobs by name, for the command line and the tests."""

from __future__ import annotations

from fleetlens.plans import fleet, geo, models, streams

JOBS = {
    "current_fleet_status": fleet.current_fleet_status,
    "normalize_readings": fleet.normalize_readings,
    "trip_state": streams.trip_state,
    "trip_series": fleet.trip_series,
    "reading_progress_series": fleet.reading_progress_series,
    "arrived_trips": fleet.arrived_trips,
    "publishable_trips": fleet.publishable_trips,
    "speed_moving_average": fleet.speed_moving_average,
    "arrival_estimates": fleet.arrival_estimates,
    "arrival_forecast_errors": fleet.arrival_forecast_errors,
    "decode_codes": fleet.decode_codes,
    "service_schedule": fleet.service_schedule,
    "consumption_status": fleet.consumption_status,
    "warning_counts": fleet.warning_counts,
    "eco_score": fleet.eco_score,
    "above_average_flags": fleet.above_average_flags,
    "driver_flags": fleet.driver_flags,
    "filter_by_delay_alerts": fleet.filter_by_delay_alerts,
    "fleet_kpis": fleet.fleet_kpis,
    "delay_histogram": fleet.delay_histogram,
    "fleet_display": fleet.fleet_display,
    "sort_fleet": fleet.sort_fleet,
    "truck_detail_labels": fleet.truck_detail_labels,
    "trip_finals": fleet.trip_finals,
    "route_baselines": fleet.route_baselines,
    "delay_labels": fleet.delay_labels,
    "labelled_snapshots": fleet.labelled_snapshots,
    "route_duration_by_snapshot": fleet.route_duration_by_snapshot,
    "standardize_labels": fleet.standardize_labels,
    "last_of_series": fleet.last_of_series,
    "training_sample": fleet.training_sample,
    "trip_history_snapshots": fleet.trip_history_snapshots,
    "arrival_labels": fleet.arrival_labels,
    "condition_tiers": geo.condition_tiers,
    "specific_consumption": geo.specific_consumption,
    "expected_consumption": geo.expected_consumption,
    "parse_weather": geo.parse_weather,
    "classify_weather": geo.classify_weather,
    "weather_enrichment": geo.weather_enrichment,
    "import_route_geometry": geo.import_route_geometry,
    "export_route_geojson": geo.export_route_geojson,
    "classify_segments": geo.classify_segments,
    "route_summary": geo.route_summary,
    "onward_routes": geo.onward_routes,
    "trucks_with_routes": geo.trucks_with_routes,
    "read_places": geo.read_places,
    "resolve_legs": geo.resolve_legs,
    "sample_place_pairs": geo.sample_place_pairs,
    "export_dimensions": streams.export_dimensions,
    "lookup_fleet_entities": geo.lookup_fleet_entities,
    "latest_artifacts": geo.latest_artifacts,
    "incident_reports": geo.incident_reports,
    "nearest_incidents": geo.nearest_incidents,
    "incident_routes": geo.incident_routes,
    "affected_trucks": geo.affected_trucks,
    "append_incidents": geo.append_incidents,
    "track_kinematics": geo.track_kinematics,
    "downsample_track": geo.downsample_track,
    "incident_crossings": geo.incident_crossings,
    "incident_episodes": geo.incident_episodes,
    "incident_passages": geo.incident_passages,
    "locate_on_route": geo.locate_on_route,
    "segment_lookahead": geo.segment_lookahead,
    "recover_driven_routes": geo.recover_driven_routes,
    "segment_speed_profile": geo.segment_speed_profile,
    "telemetry_consistency": geo.telemetry_consistency,
    "truck_daily_report": geo.truck_daily_report,
    "style_features": models.style_features,
    "style_model_training": models.style_model_training,
    "score_style": models.score_style,
    "delay_features": models.delay_features,
    "delay_model_training": models.delay_model_training,
    "score_delay": models.score_delay,
    "delay_model_backtest": models.delay_model_backtest,
    "sequence_features": models.sequence_features,
    "model_publish_reload": models.model_publish_reload,
    "deduplicate_readings_stream": streams.deduplicate_readings_stream,
    "ingest_telemetry_topic": streams.ingest_telemetry_topic,
    "status_feed_export": streams.status_feed_export,
    "incident_alert_events": streams.incident_alert_events,
    "live_fleet_status": streams.live_fleet_status,
    "live_status_feed_rows": streams.live_status_feed_rows,
    "history_stream_tables": streams.history_stream_tables,
    "stream_latest_per_truck": streams.stream_latest_per_truck,
    "close_idle_trips": streams.close_idle_trips,
    "late_reading_audit": streams.late_reading_audit,
    "export_trip_history_text": streams.export_trip_history_text,
    "export_telemetry_extract": streams.export_telemetry_extract,
}
