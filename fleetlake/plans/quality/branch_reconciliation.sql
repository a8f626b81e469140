-- uses: lake_verdicts, live_verdicts
SELECT
    date_trunc('hour', lake.msg_ts) AS hour_ts,
    count(*) AS record_count,
    count(*) FILTER (lake.reason IS NULL AND live.reason IS NULL) AS both_count,
    count(*) FILTER (lake.reason IS NULL AND live.reason IS NOT NULL) AS lake_only_count,
    count(*) FILTER (lake.reason IS NOT NULL AND live.reason IS NULL) AS live_only_count,
    count(*) FILTER (lake.reason IS NOT NULL AND live.reason IS NOT NULL) AS neither_count
FROM lake_verdicts AS lake
JOIN live_verdicts AS live USING (msg_partition, msg_offset)
GROUP BY ALL
