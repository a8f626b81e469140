-- uses: stored_status
SELECT *, row_number() OVER (PARTITION BY bus_id ORDER BY event_ts DESC)::INTEGER AS recency
FROM stored_status
QUALIFY recency <= 3
