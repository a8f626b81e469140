-- The history's rows at known stations with their labels, repeats included.
-- uses: history_rows, station_points
SELECT e.*, station_no, route_id, zone_id, max_speed, event_label(e, s) AS event_type
FROM history_rows AS e
JOIN stations AS s ON next_station = station_no
