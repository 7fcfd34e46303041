-- uses: measurements_calculated
SELECT * FROM measurements_calculated
QUALIFY row_number() OVER (PARTITION BY device_fk ORDER BY ts DESC, id DESC) = 1
