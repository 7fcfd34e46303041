-- uses: all_measurements as measured, derived_metrics
SELECT id, acceleration_total, acceleration_angle_x, acceleration_angle_y, acceleration_angle_z
FROM derived_metrics
