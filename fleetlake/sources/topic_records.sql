-- The topic's records with key and value as text; bytes that are not UTF-8 are spelt in hex.
SELECT
    coalesce(try(decode(msg_key)), '0x' || hex(msg_key)) AS msg_key,
    coalesce(try(decode(msg_value)), '0x' || hex(msg_value)) AS msg_value,
    topic,
    msg_partition,
    msg_offset,
    make_timestamp(epoch_us(msg_ts)) AS msg_ts
FROM bus_raw_events
