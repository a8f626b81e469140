-- uses: stored_status
SELECT *, date_diff('microsecond', event_ts, max(event_ts) OVER ()) / 1e6 AS age_s
FROM stored_status
QUALIFY event_ts = max(event_ts) OVER (PARTITION BY bus_id)
