-- uses: unique_events
WITH marked AS (
    SELECT *, event_ts - lag(event_ts) OVER in_order > INTERVAL 300 SECOND AS begins
    FROM unique_events
    WHERE driver_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY bus_id, driver_id ORDER BY event_ts)
), numbered AS (
    SELECT *, count(*) FILTER (begins) OVER in_order AS shift_no
    FROM marked
    WINDOW in_order AS (PARTITION BY bus_id, driver_id ORDER BY event_ts)
), shifts AS (
    SELECT
        bus_id, driver_id,
        min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS event_count
    FROM numbered
    GROUP BY bus_id, driver_id, shift_no
)
SELECT *, date_diff('microsecond', max(end_ts) OVER earlier, start_ts) / 1e6 AS rest_s
FROM shifts
WINDOW earlier AS (
    PARTITION BY driver_id ORDER BY start_ts, bus_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
