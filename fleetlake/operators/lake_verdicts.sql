-- Every decoded record with the first lake rule that it breaks, if any.
-- uses: decoded_records
SELECT
    *,
    CASE
        WHEN event_id IS NULL THEN 'event_id'
        WHEN bus_id IS NULL THEN 'bus_id'
        WHEN lat IS NULL THEN 'lat'
        WHEN lon IS NULL THEN 'lon'
        WHEN event_ts IS NULL THEN 'event_ts'
        WHEN isnan(lat) OR abs(lat) > 90 THEN 'lat_range'
        WHEN isnan(lon) OR abs(lon) > 180 THEN 'lon_range'
        WHEN speed_kmh IS NULL OR speed_kmh < 0 THEN 'speed'
    END AS reason
FROM decoded_records
