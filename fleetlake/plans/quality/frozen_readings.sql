-- uses: successive_events
WITH numbered AS (
    SELECT
        *,
        count(*) FILTER (
            lat <> previous.lat OR lon <> previous.lon OR speed_kmh <> previous.speed_kmh
        ) OVER (PARTITION BY bus_id ORDER BY event_ts, event_id) AS run_no
    FROM successive_events
)
SELECT
    first(event_id ORDER BY event_ts, event_id) AS first_event_id,
    bus_id,
    min(event_ts) AS start_ts,
    max(event_ts) AS end_ts,
    count(*) AS event_count,
    lat,
    lon,
    speed_kmh
FROM numbered
WHERE isfinite(speed_kmh) AND speed_kmh > 0
GROUP BY bus_id, run_no, lat, lon, speed_kmh
HAVING count(*) >= 5
