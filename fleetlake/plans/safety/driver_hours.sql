-- uses: unique_events
WITH marked AS (
    SELECT *, event_ts - lag(event_ts) OVER in_order > INTERVAL 900 SECOND AS begins
    FROM unique_events
    WHERE driver_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY driver_id ORDER BY event_ts)
), numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY driver_id ORDER BY event_ts) AS stint_no
    FROM marked
), stints AS (
    SELECT driver_id, min(event_ts) AS start_ts, max(event_ts) AS end_ts
    FROM numbered
    GROUP BY driver_id, stint_no
)
SELECT
    driver_id,
    start_ts::DATE AS service_date,
    min(start_ts) AS first_ts,
    max(end_ts) AS last_ts,
    count(*) AS stint_count,
    sum(date_diff('microsecond', start_ts, end_ts)) / 1e6 AS driving_s,
    max(date_diff('microsecond', start_ts, end_ts)) / 1e6 AS longest_stint_s
FROM stints
GROUP BY ALL
