-- uses: labelled_events
WITH with_peers AS (
    SELECT
        driver_id,
        event_type <> 'NORMAL' AS is_incident,
        avg((event_type <> 'NORMAL')::INTEGER) OVER (
            PARTITION BY station_no, hour(event_ts) ORDER BY driver_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP
        ) AS peer_share
    FROM labelled_events
    WHERE driver_id IS NOT NULL
)
SELECT
    driver_id,
    count(peer_share) AS compared_events,
    count(peer_share) FILTER (is_incident) AS observed,
    coalesce(sum(peer_share), 0) AS expected,
    observed / nullif(expected, 0) AS risk_ratio
FROM with_peers
GROUP BY driver_id
