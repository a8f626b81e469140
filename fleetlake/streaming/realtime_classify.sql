-- uses: live_records
SELECT
    msg_partition, msg_offset, bus_id, driver_id,
    lat, lon, speed_kmh, acceleration_ms2, event_type, event_ts
FROM live_records
