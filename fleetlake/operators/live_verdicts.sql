-- Every record as the live jobs read it, with the first reason that makes it unusable, if any.
-- uses: decoded_records
SELECT
    * REPLACE (
        live_bus_id AS bus_id,
        live_driver_id AS driver_id,
        live_speed_kmh AS speed_kmh,
        live_acceleration_ms2 AS acceleration_ms2,
        live_event_ts AS event_ts
    ),
    CASE
        WHEN NOT is_object THEN 'payload'
        WHEN live_bus_id IS NULL THEN 'bus_id'
        WHEN live_driver_id IS NULL THEN 'driver_id'
        WHEN next_station IS NULL THEN 'next_station'
        WHEN lat IS NULL THEN 'lat'
        WHEN lon IS NULL THEN 'lon'
        WHEN live_speed_kmh IS NULL THEN 'speed_kmh'
        WHEN live_acceleration_ms2 IS NULL THEN 'acceleration_ms2'
        WHEN live_event_ts IS NULL THEN 'event_ts'
        WHEN next_station NOT IN (SELECT station_no FROM stations) THEN 'unknown_station'
    END AS reason
FROM decoded_records
