-- uses: labelled_rows, station_points
WITH counted AS (
    SELECT
        s.*,
        (SELECT count(*) FROM labelled_rows AS e WHERE e.station_no = s.station_no)
            AS reading_count,
        (
            SELECT count(*) FROM labelled_rows AS e
            WHERE e.station_no = s.station_no AND event_type = 'OFF_ROUTE'
        ) AS off_route_count
    FROM stations AS s
), problems (station_no, problem) AS (
    SELECT station_no, 'no_position' FROM stations WHERE lat IS NULL OR lon IS NULL
    UNION SELECT station_no, 'no_limit' FROM stations WHERE max_speed IS NULL
    UNION SELECT station_no, 'no_route' FROM stations WHERE route_id IS NULL
    UNION SELECT station_no, 'no_approach' FROM stations WHERE coalesce(len(previous), 0) = 0
    UNION SELECT station_no, 'incomplete_point'
        FROM (SELECT station_no, unnest(previous) AS point FROM stations)
        WHERE point.lat IS NULL OR point.lon IS NULL
    UNION SELECT station_no, 'repeated_point'
        FROM station_points GROUP BY station_no, lat_e6, lon_e6 HAVING count(*) > 1
    UNION SELECT a.station_no, 'shared_point'
        FROM station_points AS a JOIN station_points AS b USING (lat_e6, lon_e6)
        WHERE a.station_no <> b.station_no
    UNION SELECT a.station_no, 'zone_spelling'
        FROM stations AS a JOIN stations AS b ON a.zone_id <> b.zone_id
            AND lower(regexp_replace(a.zone_id, '\s', '', 'g'))
                = lower(regexp_replace(b.zone_id, '\s', '', 'g'))
    UNION SELECT station_no, 'no_traffic' FROM counted WHERE reading_count = 0
    UNION SELECT station_no, 'mostly_off_route'
        FROM counted WHERE reading_count >= 20 AND 2 * off_route_count > reading_count
)
SELECT station_no, name, problem, reading_count, off_route_count
FROM problems
JOIN counted USING (station_no)
