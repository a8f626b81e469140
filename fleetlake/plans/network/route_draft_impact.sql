-- uses: unique_events, labelled_events, readable_drafts, draft_stations
WITH drafts AS (
    SELECT
        doc_id,
        station_no,
        max_speed,
        [
            (round(point.lat * 1e6), round(point.lon * 1e6))
            FOR point IN list_concat([{lat: lat, lon: lon}], previous)
        ] AS points
    FROM draft_stations
), each_draft AS (
    SELECT *, unnest((SELECT list(doc_id) FROM readable_drafts)) AS doc_id FROM unique_events
)
SELECT
    e.doc_id,
    coalesce(l.event_type, 'UNKNOWN_STATION') AS current_label,
    CASE
        WHEN d.station_no IS NULL THEN 'UNKNOWN_STATION'
        WHEN NOT list_contains(points, (round(e.lat * 1e6), round(e.lon * 1e6))) THEN 'OFF_ROUTE'
        WHEN NOT isnan(e.speed_kmh) AND e.speed_kmh > d.max_speed THEN 'OVERSPEED'
        WHEN e.acceleration_ms2 < -3 THEN 'HARSH_BRAKE'
        ELSE 'NORMAL'
    END AS draft_label,
    count(*) AS event_count
FROM each_draft AS e
LEFT JOIN labelled_events AS l USING (event_id)
LEFT JOIN drafts AS d ON d.doc_id = e.doc_id AND d.station_no = e.next_station
GROUP BY ALL
