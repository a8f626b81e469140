-- uses: stored_status, labelled_events
WITH compared AS (
    SELECT
        s.bus_id,
        s.event_ts,
        e.event_id,
        s.event_type AS stored_type,
        e.event_type AS history_type,
        concat_ws(
            ',',
            if(s.driver_id IS DISTINCT FROM e.driver_id, 'driver_id', NULL),
            if(s.lat IS DISTINCT FROM round(e.lat, 6)::FLOAT, 'lat', NULL),
            if(s.lon IS DISTINCT FROM round(e.lon, 6)::FLOAT, 'lon', NULL),
            if(s.speed_kmh IS DISTINCT FROM e.speed_kmh::FLOAT, 'speed_kmh', NULL),
            if(
                s.acceleration_ms2 IS DISTINCT FROM e.acceleration_ms2::FLOAT,
                'acceleration_ms2',
                NULL
            ),
            if(s.event_type IS DISTINCT FROM e.event_type, 'event_type', NULL)
        ) AS differing,
        e.ingestion_ts
    FROM stored_status AS s
    JOIN labelled_events AS e
        ON s.bus_id = e.bus_id AND s.event_ts = date_trunc('millisecond', e.event_ts)
    WHERE e.driver_id IS NOT NULL AND e.acceleration_ms2 IS NOT NULL
)
SELECT * EXCLUDE (ingestion_ts)
FROM compared
WINDOW same_key AS (PARTITION BY bus_id, event_ts)
QUALIFY bool_and(differing <> '') OVER same_key
    AND row_number() OVER (same_key ORDER BY ingestion_ts DESC NULLS LAST, event_id DESC) = 1
