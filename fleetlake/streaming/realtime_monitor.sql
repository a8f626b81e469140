-- uses: live_status, realtime_window_metrics
SELECT *
FROM (
    SELECT
        bus_id,
        count(*) AS status_rows,
        max(event_ts) AS last_event_ts,
        arg_max(event_type, event_ts) AS last_event_type
    FROM live_status
    GROUP BY bus_id
)
JOIN (
    SELECT
        bus_id,
        count(*) AS window_rows,
        sum(total_events)::BIGINT AS total_events,
        sum(overspeed_count)::BIGINT AS overspeed_count,
        sum(harsh_brake_count)::BIGINT AS harsh_brake_count,
        sum(off_route_count)::BIGINT AS off_route_count
    FROM realtime_window_metrics
    GROUP BY bus_id
) USING (bus_id)
