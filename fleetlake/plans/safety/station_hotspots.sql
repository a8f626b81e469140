-- uses: labelled_events
WITH counts AS (
    SELECT
        station_no,
        event_type,
        count(*) AS incident_count,
        count(*) / sum(count(*)) OVER (PARTITION BY station_no) AS incident_share
    FROM labelled_events
    GROUP BY station_no, event_type
)
SELECT
    zone_id,
    event_type,
    row_number() OVER (
        PARTITION BY zone_id, event_type ORDER BY incident_count DESC, station_no
    )::INTEGER AS hotspot_rank,
    station_no,
    name,
    incident_count,
    incident_share
FROM counts
JOIN stations USING (station_no)
WHERE event_type <> 'NORMAL'
QUALIFY hotspot_rank <= 5
