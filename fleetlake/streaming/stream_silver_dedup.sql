-- uses: lake_verdicts
SELECT
    event_id, bus_id, driver_id, next_station, lat, lon, speed_kmh, acceleration_ms2,
    ingestion_ts, event_ts
FROM lake_verdicts
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY msg_ts, msg_partition, msg_offset) = 1
