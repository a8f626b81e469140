-- uses: lake_verdicts
WITH marks AS (
    SELECT
        event_ts,
        msg_ts,
        max(event_ts) OVER (
            PARTITION BY msg_partition ORDER BY msg_offset
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS partition_mark,
        max(event_ts) OVER (
            PARTITION BY bus_id ORDER BY msg_ts, msg_partition, msg_offset
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS bus_mark
    FROM lake_verdicts
    WHERE reason IS NULL
)
SELECT
    allowance_s,
    count(event_ts) AS record_count,
    count(*) FILTER (event_ts + to_seconds(allowance_s) < msg_ts) AS behind_arrival,
    count(*) FILTER (event_ts + to_seconds(allowance_s) < partition_mark) AS behind_partition,
    count(*) FILTER (event_ts + to_seconds(allowance_s) < bus_mark) AS behind_bus
FROM (SELECT unnest([0, 10, 30, 60, 600, 3600]) AS allowance_s)
LEFT JOIN marks ON true
GROUP BY allowance_s
