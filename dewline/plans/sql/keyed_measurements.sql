-- The measurements that the log yields, with each pair serving as its own key.
-- uses: stored_measurements
SELECT *, message_id AS id, device_id || '/' || gateway_id AS device_fk FROM stored_measurements
