-- uses: successive_events
SELECT
    event_id,
    bus_id,
    event_ts,
    previous.event_id AS previous_event_id,
    great_circle_m(previous.lat, previous.lon, lat, lon) AS distance_m,
    elapsed_s
FROM successive_events
WHERE distance_m > 500 AND (elapsed_s = 0 OR distance_m / elapsed_s * 3.6 > 200)
