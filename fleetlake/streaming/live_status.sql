-- The status rows that the topic alone gives: the last record of each bus and millisecond.
-- uses: live_records
SELECT
    bus_id,
    date_trunc('millisecond', r.event_ts) AS event_ts,
    driver_id,
    lat::FLOAT AS lat,
    lon::FLOAT AS lon,
    speed_kmh::FLOAT AS speed_kmh,
    acceleration_ms2::FLOAT AS acceleration_ms2,
    event_type
FROM live_records AS r
QUALIFY row_number() OVER (
    PARTITION BY bus_id, date_trunc('millisecond', r.event_ts)
    ORDER BY msg_ts DESC, msg_partition DESC, msg_offset DESC
) = 1
