-- uses: history_rows, stream_silver_dedup
SELECT * EXCLUDE (processed_at, source_topic), false AS is_new FROM history_rows
UNION ALL BY NAME
SELECT *, true AS is_new FROM stream_silver_dedup ANTI JOIN history_rows USING (event_id)
