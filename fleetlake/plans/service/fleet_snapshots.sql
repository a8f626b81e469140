-- uses: unique_events
SELECT
    bus_id,
    date_trunc('minute', event_ts) + to_minutes(ahead) AS snapshot_ts,
    event_id,
    lat,
    lon,
    speed_kmh,
    next_station,
    date_diff('microsecond', event_ts, snapshot_ts) / 1e6 AS age_s
FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5]) AS ahead FROM unique_events)
WHERE age_s >= 0 AND age_s < 300
QUALIFY row_number() OVER (
    PARTITION BY bus_id, snapshot_ts ORDER BY event_ts DESC, event_id DESC
) = 1
