-- uses: successive_events
WITH steps AS (
    SELECT
        *,
        great_circle_m(previous.lat, previous.lon, lat, lon) AS step_m,
        elapsed_s <= 60 AND step_m <= 500 AS is_step
    FROM successive_events
)
SELECT
    bus_id,
    event_ts::DATE AS service_date,
    count(*) AS event_count,
    count(DISTINCT driver_id) AS driver_count,
    coalesce(sum(step_m) FILTER (is_step), 0) AS distance_m,
    coalesce(sum(elapsed_s) FILTER (is_step), 0) AS service_s,
    coalesce(sum(elapsed_s) FILTER (is_step AND speed_kmh = 0 AND previous.speed_kmh = 0), 0)
        AS standing_s
FROM steps
GROUP BY ALL
