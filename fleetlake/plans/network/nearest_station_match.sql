-- uses: unique_events, labelled_events, station_points
WITH misplaced AS (
    SELECT *
    FROM unique_events
    WHERE event_id NOT IN (SELECT event_id FROM labelled_events WHERE event_type <> 'OFF_ROUTE')
), in_reach AS (
    SELECT event_id, station_no, great_circle_m(lat, lon, point_lat, point_lon) AS distance_m
    FROM misplaced
    JOIN station_points ON point_lat BETWEEN lat - 0.001 AND lat + 0.001
    WHERE distance_m <= 100
    QUALIFY distance_m <= min(distance_m) OVER (PARTITION BY event_id) + 1e-6
)
SELECT event_id, next_station, min(station_no) AS matched_station, min(distance_m) AS distance_m
FROM misplaced
LEFT JOIN in_reach USING (event_id)
GROUP BY ALL
