-- uses: history_rows
SELECT * EXCLUDE (processed_at, source_topic), event_ts::DATE AS event_date, count(*) AS copies
FROM history_rows
GROUP BY ALL
