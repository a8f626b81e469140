-- Every row of the history, repeats included, with its times as UTC wall clocks.
-- Speeds go through text because DuckDB concludes from Parquet statistics that none is NaN.
SELECT * REPLACE (
    make_timestamp(epoch_us(event_ts)) AS event_ts,
    make_timestamp(epoch_us(ingestion_ts)) AS ingestion_ts,
    concat(speed_kmh)::DOUBLE AS speed_kmh
)
FROM bus_events
