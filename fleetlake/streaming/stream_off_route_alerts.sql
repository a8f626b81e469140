-- uses: live_records
WITH numbered AS (
    SELECT
        *,
        row_number() OVER in_order AS place,
        count(*) FILTER (event_type <> 'OFF_ROUTE') OVER in_order AS sequence_no,
        lead(msg_ts) OVER in_order AS next_ts
    FROM live_records
    WINDOW in_order AS (PARTITION BY bus_id ORDER BY msg_ts, msg_partition, msg_offset)
)
SELECT
    arg_min(msg_partition, place) AS msg_partition,
    arg_min(msg_offset, place) AS msg_offset,
    bus_id,
    min(msg_ts) AS started_ts,
    list(msg_ts ORDER BY place)[3] AS raised_ts,
    last(next_ts ORDER BY place) AS cleared_ts,
    count(*) AS off_route_count
FROM numbered
WHERE event_type = 'OFF_ROUTE'
GROUP BY bus_id, sequence_no
HAVING count(*) >= 3
