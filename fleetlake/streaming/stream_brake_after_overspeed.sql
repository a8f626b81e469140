-- uses: live_records
SELECT
    brake.msg_partition,
    brake.msg_offset,
    brake.bus_id,
    brake.event_ts AS brake_ts,
    brake.acceleration_ms2,
    max(fast.event_ts) AS overspeed_ts,
    max(fast.speed_kmh) AS top_speed
FROM live_records AS brake
JOIN live_records AS fast
    ON fast.bus_id = brake.bus_id
    AND fast.event_ts < brake.event_ts
    AND fast.event_ts >= brake.event_ts - INTERVAL 15 SECOND
WHERE brake.event_type = 'HARSH_BRAKE' AND brake.is_timely
    AND fast.event_type = 'OVERSPEED' AND fast.is_timely
GROUP BY ALL
