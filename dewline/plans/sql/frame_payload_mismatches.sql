-- uses: project_readings as advertised, decoded_frames
WITH in_frame AS (
    UNPIVOT (SELECT raw_data, COLUMNS(* EXCLUDE (raw_data, frame))::DOUBLE FROM decoded_frames)
    ON COLUMNS(* EXCLUDE (raw_data)) INTO NAME metric VALUE frame_value
), in_payload AS (
    UNPIVOT advertised
    ON temperature, humidity, pressure, acceleration_x, acceleration_y, acceleration_z,
        battery_voltage, tx_power, movement_counter, measurement_sequence_number, data_format
    INTO NAME metric VALUE payload_value
)
SELECT message_id, metric, gateway_id, payload_value, frame_value
FROM in_payload JOIN in_frame USING (raw_data, metric)
WHERE abs(payload_value - frame_value) > 0.000001
