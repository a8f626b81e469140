-- uses: decoded_records
SELECT
    msg_partition, msg_offset, event_id, bus_id, driver_id, next_station,
    lat, lon, speed_kmh, acceleration_ms2, ingestion_ts, event_ts
FROM decoded_records
