-- uses: decoded_records
WITH marked AS (
    SELECT
        bus_id,
        msg_ts,
        msg_ts - lag(msg_ts) OVER (PARTITION BY bus_id ORDER BY msg_ts) > INTERVAL 120 SECOND
            AS begins
    FROM decoded_records
    WHERE bus_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY bus_id ORDER BY msg_ts) AS session_no
    FROM marked
)
SELECT bus_id, min(msg_ts) AS start_ts, max(msg_ts) AS end_ts, count(*) AS record_count
FROM numbered
GROUP BY bus_id, session_no
