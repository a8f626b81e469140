"""Default names of all tables written by the jobs."""

STATIONS = "network.stations"
ROUTE_DOCUMENTS = "network.route_documents"
STATION_NUMBERS = "network.station_numbers"

BRONZE = "bronze.bus_raw_events"

SILVER = "silver.bus_events"
SILVER_BY_DAY = "silver.bus_events_by_day"
SILVER_FEED = "silver.unique_events"
SILVER_REPAIRED = "silver.repaired_events"
SILVER_RENUMBERED = "silver.renumbered_events"
SILVER_PUBLISHED = "silver.published_events"
SILVER_HELD = "silver.held_events"
SILVER_AUDIT = "silver.publication_audit"
QUARANTINE = "silver.rejected_records"

GOLD = "gold.route_metrics"
DAILY_GOLD = "gold.daily_route_metrics"
ACTIVITY_SKETCHES = "gold.daily_activity_sketches"

STATUS = "serving.bus_realtime_status"
STATUS_ARCHIVE = "serving.status_archive"
WINDOW_METRICS = "serving.bus_window_metrics"
EVENT_TIME_METRICS = "serving.event_time_metrics"
UNTIMELY_EVENTS = "serving.untimely_events"
CLASSIFIED_EVENTS = "serving.classified_events"
DEAD_LETTERS = "serving.dead_letters"
FLEET_BOARD = "serving.fleet_board"
ARRIVAL_BOARD = "serving.arrival_board"
ROUTE_ACTIVITY = "serving.route_activity"
BUS_SESSIONS = "serving.bus_sessions"
OVERSPEED_ALERTS = "serving.overspeed_alerts"
OFF_ROUTE_ALERTS = "serving.off_route_alerts"
BRAKES_AFTER_OVERSPEED = "serving.brakes_after_overspeed"

# Internal state that streaming jobs persist between micro-batches. Nothing else should read these.
ROUTE_PRESENCE = "state.route_presence"
DRIVER_WINDOWS = "state.driver_windows"
ROUTE_VERDICTS = "state.route_verdicts"
OFF_ROUTE_SEQUENCES = "state.off_route_sequences"
STATION_VISITS = "state.station_visits"
GOLD_ARRIVALS = "state.gold_arrivals"
DRIVING_INCIDENTS = "state.driving_incidents"
