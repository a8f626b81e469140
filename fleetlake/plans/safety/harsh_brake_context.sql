-- uses: unique_events, labelled_events
SELECT
    brake.event_id,
    brake.bus_id,
    brake.event_ts,
    count(*) FILTER (other.event_ts < brake.event_ts) AS before_count,
    max(other.speed_kmh) FILTER (other.event_ts < brake.event_ts) AS top_speed_before,
    count(*) FILTER (other.event_ts > brake.event_ts) AS after_count,
    min(other.speed_kmh) FILTER (other.event_ts > brake.event_ts) AS low_speed_after
FROM labelled_events AS brake
LEFT JOIN (SELECT * FROM unique_events WHERE isfinite(speed_kmh)) AS other
    ON other.bus_id = brake.bus_id
    AND other.event_ts >= brake.event_ts - INTERVAL 10 SECOND
    AND other.event_ts <= brake.event_ts + INTERVAL 10 SECOND
WHERE brake.event_type = 'HARSH_BRAKE'
GROUP BY ALL
