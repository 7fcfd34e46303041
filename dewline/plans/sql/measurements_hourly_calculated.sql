SELECT h.*, device_id, device_name, gateway_id, gateway_name
FROM measurements_hourly h JOIN devices d ON d.id = h.device_fk
