-- uses: successive_visits
SELECT
    from_station,
    to_station,
    count(*) AS leg_count,
    avg(travel_s) AS mean_s,
    quantile_cont(travel_s, 0.5) AS median_s,
    quantile_cont(travel_s, 0.9) AS p90_s
FROM successive_visits
WHERE to_stop = (from_stop + 1) % stop_count
GROUP BY ALL
