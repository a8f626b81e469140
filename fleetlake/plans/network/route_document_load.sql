-- uses: draft_stations
SELECT doc_id, station_no, name, lat, lon, max_speed, len(previous)::INTEGER AS previous_count
FROM draft_stations
