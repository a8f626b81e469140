WITH steps AS (
    SELECT
        msg_partition,
        msg_offset,
        msg_offset - lag(msg_offset) OVER in_order > 1 AS after_hole,
        msg_ts < lag(msg_ts) OVER in_order AS is_backward,
        octet_length(msg_value) > 0 AND row_number() OVER same_payload > 1 AS is_resent
    FROM bus_raw_events
    WINDOW
        in_order AS (PARTITION BY msg_partition ORDER BY msg_offset),
        same_payload AS (PARTITION BY msg_value ORDER BY msg_ts, msg_partition, msg_offset)
)
SELECT
    msg_partition,
    count(*) AS record_count,
    min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset,
    max(msg_offset) - min(msg_offset) + 1 - count(*) AS missing_offsets,
    count(*) FILTER (after_hole) AS hole_count,
    count(*) FILTER (is_backward) AS backward_steps,
    count(*) FILTER (is_resent) AS resent_count
FROM steps
GROUP BY msg_partition
