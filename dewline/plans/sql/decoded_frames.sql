-- The decodable hex strings among `advertised(raw_data)`, each with its frame and metrics.
WITH found AS (
    SELECT DISTINCT raw_data,
        regexp_extract(upper(raw_data), '(?s)^(?:..)*?FF9904(.{0,48})', 1) AS frame
    FROM advertised
), words AS (
    SELECT *, list_transform([3, 7, 11, 15, 19, 23, 27, 31, 33],
        lambda start: ('0x' || substr(frame, start, 4))::INT) AS w,
        list_transform(w, lambda word: nullif(if(word > 32767, word - 65536, word), -32768)) AS s
    FROM found
    WHERE regexp_full_match(frame, '05[0-9A-F]{46}')
)
SELECT raw_data, frame,
    (s[1] * 0.005)::DECIMAL(7, 4) AS temperature,
    (nullif(w[2], 65535) * 0.0025)::DECIMAL(7, 4) AS humidity,
    (nullif(w[3], 65535) + 50000)::BIGINT AS pressure,
    (s[4] * 0.001)::DECIMAL(7, 4) AS acceleration_x,
    (s[5] * 0.001)::DECIMAL(7, 4) AS acceleration_y,
    (s[6] * 0.001)::DECIMAL(7, 4) AS acceleration_z,
    ((nullif(w[7] // 32, 2047) + 1600) * 0.001)::DECIMAL(5, 3) AS battery_voltage,
    (nullif(w[7] % 32, 31) * 2 - 40)::TINYINT AS tx_power,
    nullif(w[8] // 256, 255) AS movement_counter,
    nullif(w[9], 65535) AS measurement_sequence_number,
    5::SMALLINT AS data_format
FROM words
