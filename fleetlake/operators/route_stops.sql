-- Each station's place on its route.
SELECT
    station_no,
    route_id,
    row_number() OVER (PARTITION BY route_id ORDER BY station_no) - 1 AS stop_no,
    count(*) OVER (PARTITION BY route_id) AS stop_count
FROM stations
WHERE route_id IS NOT NULL
