-- uses: readable_drafts, draft_stations
WITH pairs AS (
    SELECT doc_id, lag(doc_id) OVER (ORDER BY doc_id) AS base_doc_id
    FROM readable_drafts
    QUALIFY base_doc_id IS NOT NULL
), places AS (
    SELECT DISTINCT pairs.*, station_no
    FROM pairs
    JOIN draft_stations AS s ON s.doc_id IN (pairs.doc_id, pairs.base_doc_id)
), compared AS (
    SELECT
        p.doc_id,
        p.station_no,
        p.base_doc_id,
        CASE
            WHEN a.doc_id IS NULL THEN 'added'
            WHEN b.doc_id IS NULL THEN 'removed'
            ELSE 'changed'
        END AS change_type,
        if(change_type = 'changed', a.name IS DISTINCT FROM b.name, NULL) AS name_changed,
        if(change_type = 'changed', (a.lat, a.lon) IS DISTINCT FROM (b.lat, b.lon), NULL) AS moved,
        if(change_type = 'changed', a.max_speed IS DISTINCT FROM b.max_speed, NULL)
            AS limit_changed,
        if(change_type = 'changed', a.previous IS DISTINCT FROM b.previous, NULL)
            AS approach_changed
    FROM places AS p
    LEFT JOIN draft_stations AS a ON a.doc_id = p.base_doc_id AND a.station_no = p.station_no
    LEFT JOIN draft_stations AS b ON b.doc_id = p.doc_id AND b.station_no = p.station_no
)
SELECT *
FROM compared
WHERE change_type <> 'changed' OR name_changed OR moved OR limit_changed OR approach_changed
