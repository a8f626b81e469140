-- uses: station_arrivals
WITH headways AS (
    SELECT
        station_no,
        arrival_ts::DATE AS service_date,
        date_diff('microsecond', lag(arrival_ts) OVER in_order, arrival_ts) / 1e6 AS headway
    FROM station_arrivals
    WINDOW in_order AS (PARTITION BY station_no, arrival_ts::DATE ORDER BY arrival_ts)
)
SELECT
    station_no,
    service_date,
    count(*) AS headway_count,
    avg(headway) AS mean_headway_s,
    max(headway) AS max_headway_s,
    count(*) FILTER (headway < 60) AS bunched_count,
    sum(headway * headway) / nullif(2 * sum(headway), 0) AS expected_wait_s
FROM headways
WHERE headway IS NOT NULL
GROUP BY ALL
