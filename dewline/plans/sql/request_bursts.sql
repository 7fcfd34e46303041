WITH loads AS (
    SELECT *, count(*) OVER (PARTITION BY client_ip ORDER BY epoch_us(requested_at)
        RANGE 59999999 PRECEDING) AS recent
    FROM (SELECT DISTINCT * FROM config_requests)
)
SELECT client_ip, count(*) AS requests, max(recent) AS peak_load,
    count(*) FILTER (recent > 100) AS over_limit,
    min(requested_at) FILTER (recent > 100) AS first_over
FROM loads
GROUP BY client_ip
