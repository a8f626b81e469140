-- uses: live_status, stored_status
SELECT * FROM live_status
UNION ALL
SELECT * FROM stored_status ANTI JOIN live_status USING (bus_id, event_ts)
