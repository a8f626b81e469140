-- The stations of each readable draft. The JSON text of anything but a number does not cast.
-- uses: readable_drafts
SELECT
    doc_id,
    item.key::BIGINT AS station_no,
    CASE WHEN json_type(item.value, '$.name') = 'VARCHAR' THEN item.value ->> '$.name' END AS name,
    try_cast((item.value -> '$.lat')::VARCHAR || '' AS DOUBLE) AS lat,
    try_cast((item.value -> '$.lon')::VARCHAR || '' AS DOUBLE) AS lon,
    try_cast((item.value -> '$.max_speed')::VARCHAR || '' AS DOUBLE) AS max_speed,
    CASE WHEN json_type(item.value, '$.previous') = 'ARRAY' THEN [
        {
            lat: try_cast(json_extract(point, '$.lat')::VARCHAR || '' AS DOUBLE),
            lon: try_cast(json_extract(point, '$.lon')::VARCHAR || '' AS DOUBLE)
        }
        FOR point IN json_extract(item.value, '$.previous[*]')
    ] END AS previous
FROM readable_drafts, json_each(doc_text) AS item
