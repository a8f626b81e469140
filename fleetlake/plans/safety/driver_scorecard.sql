-- uses: labelled_events
SELECT
    driver_id,
    count(*) AS total_events,
    count(*) FILTER (event_type = 'OVERSPEED') AS overspeed_count,
    count(*) FILTER (event_type = 'HARSH_BRAKE') AS harsh_brake_count,
    count(*) FILTER (event_type = 'OFF_ROUTE') AS off_route_count,
    count(DISTINCT bus_id) AS bus_count,
    count(*) FILTER (event_type <> 'NORMAL') / count(*) AS incident_rate,
    rank() OVER (ORDER BY incident_rate DESC) AS rate_rank
FROM labelled_events
WHERE driver_id IS NOT NULL
GROUP BY driver_id
