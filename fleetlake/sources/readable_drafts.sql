-- The route documents that are one complete JSON array.
SELECT doc_id, doc_text
FROM route_documents
WHERE CASE WHEN json_valid(doc_text) THEN json_type(doc_text) END = 'ARRAY'
