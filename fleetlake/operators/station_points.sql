-- Every complete point of every station, as listed and in millionths of a degree.
SELECT
    station_no,
    point.lat AS point_lat,
    point.lon AS point_lon,
    round(point.lat * 1e6) AS lat_e6,
    round(point.lon * 1e6) AS lon_e6
FROM (
    SELECT station_no, unnest(list_concat([{lat: lat, lon: lon}], previous)) AS point FROM stations
)
WHERE point.lat IS NOT NULL AND point.lon IS NOT NULL
