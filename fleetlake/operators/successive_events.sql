-- Every event once, beside the one before it on its bus.
-- uses: unique_events
SELECT
    e.*,
    lag(e) OVER in_order AS previous,
    date_diff('microsecond', lag(event_ts) OVER in_order, event_ts) / 1e6 AS elapsed_s
FROM unique_events AS e
WINDOW in_order AS (PARTITION BY bus_id ORDER BY event_ts, event_id)
