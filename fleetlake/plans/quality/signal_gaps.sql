-- uses: successive_events
SELECT
    bus_id,
    previous.event_ts AS start_ts,
    event_ts AS end_ts,
    elapsed_s AS gap_s,
    previous.next_station AS station_before,
    next_station AS station_after,
    great_circle_m(previous.lat, previous.lon, lat, lon) AS distance_m
FROM successive_events
WHERE elapsed_s > 30 AND elapsed_s <= 1800
