-- uses: stored_status
SELECT
    *,
    event_ts < least(TIMESTAMP '2025-03-10 12:00:00', max(event_ts) OVER (PARTITION BY bus_id))
        AS archived
FROM stored_status
