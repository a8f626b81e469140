-- uses: station_arrivals
SELECT
    station_no,
    hour(arrival_ts)::INTEGER AS hour_of_day,
    count(*) AS visit_count,
    avg(dwell) AS mean_dwell_s,
    quantile_cont(dwell, 0.9) AS p90_dwell_s,
    max(dwell) AS max_dwell_s
FROM (
    SELECT *, date_diff('microsecond', arrival_ts, departure_ts) / 1e6 AS dwell
    FROM station_arrivals
)
GROUP BY ALL
