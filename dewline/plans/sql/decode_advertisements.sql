-- uses: archived_advertisements as advertised, decoded_frames
SELECT device_id, gateway_id, ts, rssi, frame IS NOT NULL AS decoded, f.* EXCLUDE (raw_data, frame)
FROM advertisements a LEFT JOIN decoded_frames f ON f.raw_data = a.raw_data
