-- uses: stored_status, labelled_events
WITH candidates AS (
    SELECT
        bus_id,
        date_trunc('millisecond', e.event_ts) AS event_ts,
        driver_id,
        round(lat, 6)::FLOAT AS lat,
        round(lon, 6)::FLOAT AS lon,
        speed_kmh::FLOAT AS speed_kmh,
        acceleration_ms2::FLOAT AS acceleration_ms2,
        event_type
    FROM labelled_events AS e
    WHERE driver_id IS NOT NULL AND e.acceleration_ms2 IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY bus_id, date_trunc('millisecond', e.event_ts)
        ORDER BY ingestion_ts DESC NULLS LAST, event_id DESC
    ) = 1
)
SELECT *, false AS backfilled FROM stored_status
UNION ALL
SELECT *, true AS backfilled FROM candidates ANTI JOIN stored_status USING (bus_id, event_ts)
