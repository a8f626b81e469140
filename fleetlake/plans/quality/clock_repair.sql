-- uses: unique_events
WITH timed AS (
    SELECT
        *,
        date_diff('microsecond', event_ts, ingestion_ts) AS latency,
        CASE
            WHEN ingestion_ts IS NULL THEN 'unchecked'
            WHEN latency < 0 THEN 'ahead'
            WHEN latency > 30 * 86400e6 THEN 'reset'
            ELSE 'sound'
        END AS clock_state
    FROM unique_events
), buses AS (
    SELECT bus_id, list_sort(list(latency))[(count(*) + 1) // 2] AS usual
    FROM timed
    WHERE clock_state = 'sound'
    GROUP BY bus_id
)
SELECT
    event_id,
    bus_id,
    event_ts,
    clock_state,
    CASE
        WHEN clock_state IN ('ahead', 'reset')
            THEN make_timestamp(epoch_us(ingestion_ts) - coalesce(usual, 0))
        ELSE event_ts
    END AS repaired_ts
FROM timed
LEFT JOIN buses USING (bus_id)
