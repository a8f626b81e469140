-- uses: labelled_events
WITH instants AS (
    SELECT
        route_id,
        bus_id,
        event_ts,
        count(DISTINCT bus_id) OVER (
            PARTITION BY route_id ORDER BY epoch_us(event_ts)
            RANGE BETWEEN 299999999 PRECEDING AND CURRENT ROW
        ) AS serving
    FROM labelled_events
    WHERE route_id IS NOT NULL
)
SELECT
    route_id,
    event_ts::DATE AS service_date,
    max(serving) AS peak_buses,
    first(event_ts ORDER BY serving DESC, event_ts) AS peak_ts,
    count(DISTINCT bus_id) AS bus_count
FROM instants
GROUP BY ALL
