-- uses: payload_members
SELECT
    name AS field_name,
    CASE
        WHEN type = 'VARCHAR' THEN 'string'
        WHEN type IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(type)
        ELSE 'number'
    END AS json_type,
    count(*) AS record_count,
    min(msg_ts) AS first_seen,
    max(msg_ts) AS last_seen,
    name IN (
        'event_id', 'bus_id', 'driver_id', 'next_station', 'timestamp',
        'lat', 'lon', 'speed_kmh', 'acceleration_ms2', 'ingestion_ts'
    ) AS declared
FROM payload_members
GROUP BY ALL
