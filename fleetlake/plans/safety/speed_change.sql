-- uses: successive_events
SELECT
    event_id,
    bus_id,
    event_ts,
    acceleration_ms2,
    elapsed_s,
    CASE WHEN isfinite(speed_kmh) AND isfinite(previous.speed_kmh)
        THEN speed_kmh - previous.speed_kmh
    END AS speed_delta,
    speed_delta / nullif(elapsed_s, 0) AS kmh_per_s
FROM successive_events
WHERE elapsed_s IS NOT NULL
