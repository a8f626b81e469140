-- uses: live_records
SELECT
    bus_id, event_ts, driver_id, next_station, lat, lon, speed_kmh, event_type,
    max(event_ts) FILTER (event_type <> 'NORMAL') OVER bus AS last_incident_ts,
    max(msg_ts) OVER bus AS last_heard_ts,
    count(*) OVER bus AS total_events
FROM live_records
WINDOW bus AS (PARTITION BY bus_id)
QUALIFY row_number() OVER (
    PARTITION BY bus_id ORDER BY event_ts DESC, msg_ts DESC, msg_partition DESC, msg_offset DESC
) = 1
