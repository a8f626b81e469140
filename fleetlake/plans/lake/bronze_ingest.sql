-- uses: topic_records
SELECT msg_key, msg_value, topic, msg_partition, msg_offset, msg_ts FROM topic_records
