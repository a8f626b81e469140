-- uses: lake_verdicts
WITH bundles AS (
    SELECT
        msg_partition, msg_offset, msg_ts,
        CASE WHEN json_valid(msg_value) THEN
            CASE json_type(msg_value) WHEN 'ARRAY' THEN msg_value ELSE '[' || msg_value || ']' END
        END AS bundle
    FROM lake_verdicts
    WHERE reason IS NOT NULL
), messages AS (
    SELECT bundles.* EXCLUDE (bundle), item.key::INTEGER AS element_no, item.value AS message
    FROM bundles, json_each(bundle) AS item
    WHERE item.type = 'OBJECT'
), members AS (
    SELECT
        messages.* EXCLUDE (message),
        lower(member.key) AS name,
        member.value::VARCHAR || '' AS token,
        CASE WHEN member.type = 'VARCHAR' THEN member.value ->> '$' END AS text
    FROM messages, json_each(message) AS member
    WHERE regexp_full_match(member.key, '\w+')
    QUALIFY member.id = max(member.id) OVER (PARTITION BY msg_partition, msg_offset, element_no, name)
), typed AS (
    SELECT
        *,
        try_cast(CASE
            WHEN text = 'NaN' THEN text
            WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND isfinite(try_cast(text AS DOUBLE)) THEN text
            ELSE token
        END AS DOUBLE) AS number,
        try_cast(trunc(number) AS INTEGER)::BIGINT AS whole,
        regexp_extract(
            text,
            '^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):\d\d)(:\d\d(?:\.\d+)?)?(Z|[+-]\d\d(?::?\d\d)?)?$',
            ['clock', 'seconds', 'zone']
        ) AS iso,
        make_timestamp(epoch_us(try_cast(
            iso['clock'] || coalesce(nullif(iso['seconds'], ''), ':00')
            || coalesce(nullif(iso['zone'], ''), 'Z') AS TIMESTAMPTZ
        ))) AS instant
    FROM members
), events AS (
    SELECT
        max(coalesce(text, if(regexp_full_match(token, '-?\d+'), token, NULL)))
            FILTER (name = 'event_id') AS event_id,
        msg_partition,
        msg_offset,
        element_no,
        msg_ts,
        max(whole) FILTER (name = 'bus_id') AS bus_id,
        max(whole) FILTER (name = 'driver_id') AS driver_id,
        max(whole) FILTER (name = 'next_station') AS next_station,
        max(number) FILTER (name = 'lat') AS lat,
        max(number) FILTER (name = 'lon') AS lon,
        max(number) FILTER (name = 'speed_kmh') AS speed_kmh,
        max(number) FILTER (name = 'acceleration_ms2') AS acceleration_ms2,
        max(instant) FILTER (name = 'ingestion_ts') AS ingestion_ts,
        max(instant) FILTER (name = 'timestamp') AS event_ts
    FROM typed
    GROUP BY ALL
)
SELECT * EXCLUDE (msg_ts)
FROM events
WHERE event_id IS NOT NULL AND bus_id IS NOT NULL AND event_ts IS NOT NULL
    AND abs(lat) <= 90 AND abs(lon) <= 180 AND speed_kmh >= 0
    AND event_id NOT IN (SELECT event_id FROM lake_verdicts WHERE reason IS NULL)
QUALIFY row_number() OVER (
    PARTITION BY event_id ORDER BY msg_ts, msg_partition, msg_offset, element_no
) = 1
