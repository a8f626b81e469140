-- uses: labelled_events
WITH marked AS (
    SELECT
        *,
        event_type <> lag(event_type) OVER in_order
            OR event_ts - lag(event_ts) OVER in_order > INTERVAL 30 SECOND AS begins
    FROM labelled_events
    WINDOW in_order AS (PARTITION BY bus_id ORDER BY event_ts, event_id)
), numbered AS (
    SELECT *, count(*) FILTER (begins) OVER in_order AS episode_no
    FROM marked
    WINDOW in_order AS (PARTITION BY bus_id ORDER BY event_ts, event_id)
)
SELECT
    first(event_id ORDER BY event_ts, event_id) AS first_event_id,
    bus_id,
    event_type,
    min(event_ts) AS start_ts,
    max(event_ts) AS end_ts,
    count(*) AS event_count,
    max(speed_kmh) FILTER (isfinite(speed_kmh)) AS top_speed
FROM numbered
WHERE event_type <> 'NORMAL'
GROUP BY bus_id, episode_no, event_type
