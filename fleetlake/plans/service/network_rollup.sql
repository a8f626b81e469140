-- uses: labelled_events
SELECT
    grouping(route_id, zone_id, event_date)::INTEGER AS rolled_up,
    route_id,
    zone_id,
    event_date,
    count(*) AS total_events,
    count(*) FILTER (event_type = 'OVERSPEED') AS overspeed_count,
    count(*) FILTER (event_type = 'HARSH_BRAKE') AS harsh_brake_count,
    count(*) FILTER (event_type = 'OFF_ROUTE') AS off_route_count,
    count(DISTINCT bus_id) AS bus_count,
    avg(speed_kmh) FILTER (isfinite(speed_kmh)) AS avg_speed
FROM (SELECT *, event_ts::DATE AS event_date FROM labelled_events)
GROUP BY CUBE (route_id, zone_id, event_date)
HAVING count(*) > 0
