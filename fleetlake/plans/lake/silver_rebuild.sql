-- uses: lake_verdicts
SELECT
    event_id, bus_id, driver_id, next_station, lat, lon, speed_kmh, acceleration_ms2,
    ingestion_ts, event_ts, 'bus_raw_events' AS source_topic
FROM lake_verdicts
WHERE reason IS NULL
