-- The stored status rows, with their times as UTC wall clocks.
SELECT * REPLACE (make_timestamp(epoch_us(event_ts)) AS event_ts) FROM bus_realtime_status
