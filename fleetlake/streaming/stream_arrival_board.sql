-- uses: live_records, segment_travel_times
WITH RECURSIVE arrivals AS (
    SELECT DISTINCT bus_id, station_no AS from_station, event_ts AS arrival_ts
    FROM live_records AS e
    JOIN stations AS s ON next_station = station_no
    WHERE is_timely AND e.lat = round(s.lat, 6) AND e.lon = round(s.lon, 6)
    QUALIFY coalesce(
        event_ts - lag(event_ts) OVER (PARTITION BY bus_id, station_no ORDER BY event_ts)
            > INTERVAL 120 SECOND,
        true
    )
), latest AS (
    SELECT *
    FROM arrivals
    QUALIFY row_number() OVER (PARTITION BY bus_id ORDER BY arrival_ts DESC, from_station DESC) = 1
), ahead AS (
    SELECT
        bus_id, from_station AS station_no, from_station, arrival_ts,
        0 AS stops_ahead, 0::DOUBLE AS expected_s
    FROM latest
    UNION ALL
    SELECT bus_id, to_station, a.from_station, arrival_ts, stops_ahead + 1, expected_s + median_s
    FROM ahead AS a
    JOIN segment_travel_times AS s ON s.from_station = station_no AND to_station <> a.from_station
)
SELECT * FROM ahead WHERE stops_ahead > 0
