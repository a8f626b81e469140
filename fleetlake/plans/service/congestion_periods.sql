-- uses: labelled_events
WITH moving AS (
    SELECT
        station_no,
        speed_kmh,
        epoch_us(time_bucket(INTERVAL 5 MINUTE, event_ts)) // 300000000 AS slot,
        quantile_cont(speed_kmh, 0.85) OVER (PARTITION BY station_no) AS free_flow_speed
    FROM labelled_events
    WHERE isfinite(speed_kmh) AND speed_kmh > 0
), congested AS (
    SELECT
        station_no,
        slot,
        slot - row_number() OVER (PARTITION BY station_no ORDER BY slot) AS period_no
    FROM moving
    GROUP BY station_no, slot, free_flow_speed
    HAVING count(*) >= 3 AND avg(speed_kmh) < free_flow_speed / 2 - 1e-6
)
SELECT
    station_no,
    make_timestamp(min(slot) * 300000000) AS start_ts,
    make_timestamp((max(slot) + 1) * 300000000) AS end_ts,
    count(*) AS event_count,
    avg(speed_kmh) AS avg_speed,
    free_flow_speed
FROM moving
JOIN congested USING (station_no, slot)
GROUP BY station_no, period_no, free_flow_speed
