-- uses: successive_visits, route_stops
SELECT bus_id, from_station, from_ts, station_no, to_station, to_ts
FROM (SELECT *, (to_stop - from_stop + stop_count) % stop_count AS ahead FROM successive_visits)
JOIN route_stops USING (route_id, stop_count)
WHERE ahead BETWEEN 2 AND 4
    AND (stop_no - from_stop + stop_count) % stop_count BETWEEN 1 AND ahead - 1
