-- uses: history_rows, silver_rebuild
WITH stored AS (
    SELECT event_ts::DATE AS event_date, event_id, count(*) AS old FROM history_rows GROUP BY ALL
), candidate AS (
    SELECT event_ts::DATE AS event_date, event_id, count(*) AS new FROM silver_rebuild GROUP BY ALL
)
SELECT
    event_date,
    coalesce(sum(old), 0)::BIGINT AS stored_rows,
    coalesce(sum(new), 0)::BIGINT AS candidate_rows,
    count(*) FILTER (new IS NULL) AS lost_events,
    count(*) FILTER (old IS NULL) AS new_events,
    CASE
        WHEN candidate_rows = 0 THEN 'untouched'
        WHEN lost_events > 0 THEN 'held'
        ELSE 'published'
    END AS outcome,
    if(outcome = 'published', candidate_rows, stored_rows) AS final_rows
FROM stored
FULL JOIN candidate USING (event_date, event_id)
GROUP BY event_date
