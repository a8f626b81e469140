-- uses: driver_shifts
SELECT
    driver_id,
    a.bus_id AS bus_a,
    b.bus_id AS bus_b,
    greatest(a.start_ts, b.start_ts) AS overlap_start,
    least(a.end_ts, b.end_ts) AS overlap_end,
    date_diff('microsecond', overlap_start, overlap_end) / 1e6 AS overlap_s
FROM driver_shifts AS a
JOIN driver_shifts AS b USING (driver_id)
WHERE a.bus_id < b.bus_id AND overlap_s > 0
