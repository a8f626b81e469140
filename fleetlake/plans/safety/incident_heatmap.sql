-- uses: labelled_events
SELECT
    cell_size,
    floor(round(lat * 1e6) / cell_size)::BIGINT AS cell_y,
    floor(round(lon * 1e6) / cell_size)::BIGINT AS cell_x,
    count(*) AS total_events,
    count(*) FILTER (event_type = 'OVERSPEED') AS overspeed_count,
    count(*) FILTER (event_type = 'HARSH_BRAKE') AS harsh_brake_count,
    count(*) FILTER (event_type = 'OFF_ROUTE') AS off_route_count
FROM (SELECT *, unnest([1000, 10000, 100000]) AS cell_size FROM labelled_events)
GROUP BY ALL
