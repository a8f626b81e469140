-- The usable records with their labels.
-- uses: live_verdicts, station_points
SELECT
    e.* REPLACE (round(e.lat, 6) AS lat, round(e.lon, 6) AS lon),
    route_id,
    max_speed,
    event_label(e, s) AS event_type,
    abs(date_diff('microsecond', event_ts, msg_ts)) <= 600e6 AS is_timely
FROM live_verdicts AS e
JOIN stations AS s ON next_station = station_no
WHERE reason IS NULL
