-- Every record with its fields as the lake reads them, and five as the live jobs do.
-- uses: topic_records, payload_members
WITH typed AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(token, '-?\d+') THEN token END AS digits,
        try_cast(digits AS INTEGER)::BIGINT AS whole,
        try_cast(CASE WHEN text = 'NaN' THEN text ELSE token END AS DOUBLE) AS number,
        CASE
            WHEN regexp_full_match(text, '[+-]?\d+') THEN try_cast(text AS INTEGER)
            ELSE try_cast(trunc(number) AS INTEGER)
        END::BIGINT AS coerced_whole,
        CASE
            WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN try_cast(text AS DOUBLE)
            ELSE number
        END AS coerced_number,
        regexp_extract(
            text,
            '^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):\d\d)(:\d\d(?:\.\d+)?)?(Z|[+-]\d\d(?::?\d\d)?)?$',
            ['clock', 'seconds', 'zone']
        ) AS iso,
        make_timestamp(epoch_us(
            try_cast(
                iso['clock'] || coalesce(nullif(iso['seconds'], ''), ':00')
                || coalesce(nullif(iso['zone'], ''), 'Z') AS TIMESTAMPTZ
            )
        )) AS coerced_instant,
        CASE WHEN iso['seconds'] <> '' THEN coerced_instant END AS instant
    FROM payload_members
)
SELECT
    r.msg_partition,
    r.msg_offset,
    r.msg_ts,
    r.msg_value,
    coalesce(CASE WHEN json_valid(msg_value) THEN json_type(msg_value) END = 'OBJECT', false)
        AS is_object,
    max(coalesce(text, digits)) FILTER (name = 'event_id') AS event_id,
    max(whole) FILTER (name = 'bus_id') AS bus_id,
    max(whole) FILTER (name = 'driver_id') AS driver_id,
    max(whole) FILTER (name = 'next_station') AS next_station,
    max(number) FILTER (name = 'lat') AS lat,
    max(number) FILTER (name = 'lon') AS lon,
    max(number) FILTER (name = 'speed_kmh') AS speed_kmh,
    max(number) FILTER (name = 'acceleration_ms2') AS acceleration_ms2,
    max(instant) FILTER (name = 'ingestion_ts') AS ingestion_ts,
    max(instant) FILTER (name = 'timestamp') AS event_ts,
    max(coerced_whole) FILTER (name = 'bus_id') AS live_bus_id,
    max(coerced_whole) FILTER (name = 'driver_id') AS live_driver_id,
    max(coerced_number) FILTER (name = 'speed_kmh') AS live_speed_kmh,
    max(coerced_number) FILTER (name = 'acceleration_ms2') AS live_acceleration_ms2,
    max(coerced_instant) FILTER (name = 'timestamp') AS live_event_ts
FROM topic_records AS r
LEFT JOIN typed USING (msg_partition, msg_offset)
GROUP BY ALL
