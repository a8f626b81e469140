"""Registry of the reports that can be run on a ``Dataset``, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetlake.plans.lake import audit, bronze, gold, recovery, refresh, replay, silver
from fleetlake.plans.models import (
    anomalies,
    brake_risk,
    driver_styles,
    speed_forecast,
    travel_time,
)
from fleetlake.plans.network import documents, positions, renumbering, station_list
from fleetlake.plans.quality import clocks, sensors, topic
from fleetlake.plans.safety import braking, drivers, incidents, near_misses
from fleetlake.plans.service import activity_sketches, fleet, stops, traffic, travel
from fleetlake.plans.serving import retention, status, windows
from fleetlake.plans.tracks import detours, matching, shapes, simplification
from fleetlake.streaming import (
    arrival_board,
    brake_pattern,
    classify,
    event_time,
    fleet_board,
    monitor,
    off_route_alerts,
    overspeed_alerts,
    route_activity,
    sessions,
    silver_feed,
)

Report = Callable[[SparkSession, str], DataFrame]

REPORTS: dict[str, Report] = {
    report.__name__: report
    for report in (
        bronze.bronze_ingest,
        gold.gold_route_metrics,
        gold.gold_daily_refresh,
        refresh.lake_refresh,
        replay.event_replay_export,
        silver.decode_payloads,
        silver.silver_rebuild,
        silver.silver_rejects,
        silver.silver_incremental_merge,
        silver.silver_compaction,
        audit.silver_audited_publish,
        recovery.quarantine_recovery,
        status.latest_status,
        status.recent_status,
        status.status_backfill,
        status.status_drift,
        retention.status_retention,
        windows.bus_window_metrics,
        windows.arrival_window_metrics,
        brake_pattern.stream_brake_after_overspeed,
        classify.realtime_classify,
        classify.realtime_dead_letters,
        event_time.stream_event_time_metrics,
        fleet_board.stream_fleet_board,
        arrival_board.stream_arrival_board,
        monitor.realtime_status,
        monitor.realtime_window_metrics,
        monitor.realtime_monitor,
        off_route_alerts.stream_off_route_alerts,
        overspeed_alerts.stream_overspeed_alerts,
        route_activity.stream_route_activity,
        sessions.stream_bus_sessions,
        silver_feed.stream_silver_dedup,
        documents.route_document_load,
        documents.route_document_changes,
        documents.route_draft_impact,
        positions.route_points,
        positions.classify_events,
        positions.off_route_events,
        positions.nearest_station_match,
        station_list.station_list_audit,
        renumbering.station_renumbering,
        sensors.ingest_latency,
        sensors.signal_gaps,
        sensors.position_jumps,
        sensors.frozen_readings,
        clocks.clock_repair,
        topic.topic_offset_audit,
        topic.payload_field_profile,
        topic.branch_reconciliation,
        topic.lateness_profile,
        braking.speed_change,
        braking.harsh_brake_context,
        drivers.driver_scorecard,
        drivers.driver_peer_comparison,
        drivers.driver_shifts,
        drivers.driver_hours,
        drivers.driver_conflicts,
        incidents.incident_episodes,
        incidents.station_hotspots,
        incidents.incident_heatmap,
        incidents.approx_off_route_cells,
        near_misses.near_miss_candidates,
        activity_sketches.approx_active_fleet,
        fleet.bus_daily_summary,
        fleet.fleet_snapshots,
        fleet.fleet_peak_in_service,
        stops.station_arrivals,
        stops.station_dwell_times,
        stops.station_headways,
        stops.skipped_stations,
        traffic.station_speed_percentiles,
        traffic.congestion_periods,
        traffic.approx_speed_quantiles,
        traffic.network_rollup,
        travel.segment_travel_times,
        travel.route_laps,
        travel.hub_travel_times,
        detours.detour_areas,
        matching.map_matching,
        shapes.route_shape_inference,
        simplification.track_simplification,
        anomalies.telemetry_anomalies,
        brake_risk.harsh_brake_model,
        driver_styles.driver_style_clusters,
        speed_forecast.station_speed_forecast,
        travel_time.travel_time_model,
    )
}
