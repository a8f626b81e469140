-- The top-level members of each payload that is one object; of a repeated name, the last.
-- uses: topic_records
SELECT
    msg_partition,
    msg_offset,
    msg_ts,
    member.key AS name,
    member.type AS type,
    member.value::VARCHAR || '' AS token,
    CASE WHEN member.type = 'VARCHAR' THEN member.value ->> '$' END AS text
FROM (
    SELECT *, CASE WHEN json_valid(msg_value) THEN msg_value END AS payload FROM topic_records
), json_each(payload) AS member
WHERE json_type(payload) = 'OBJECT'
QUALIFY member.id = max(member.id) OVER (PARTITION BY msg_partition, msg_offset, member.key)
