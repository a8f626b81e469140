SELECT
    station_no,
    (generate_subscripts(points, 1) - 1)::INTEGER AS point_no,
    round(unnest(points).lat * 1e6)::BIGINT AS lat_e6,
    round(unnest(points).lon * 1e6)::BIGINT AS lon_e6,
    len(points)::INTEGER AS point_count
FROM (SELECT station_no, list_concat([{lat: lat, lon: lon}], previous) AS points FROM stations)
