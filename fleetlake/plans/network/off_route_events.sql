-- uses: labelled_events, station_points
SELECT
    event_id, bus_id, next_station, event_ts,
    min(great_circle_m(lat, lon, point_lat, point_lon)) AS distance_m
FROM labelled_events
LEFT JOIN station_points USING (station_no)
WHERE event_type = 'OFF_ROUTE'
GROUP BY ALL
