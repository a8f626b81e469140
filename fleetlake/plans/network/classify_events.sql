-- uses: unique_events, labelled_events
SELECT event_id, e.bus_id, e.event_ts, route_id, zone_id, max_speed, event_type
FROM unique_events AS e
LEFT JOIN labelled_events USING (event_id)
