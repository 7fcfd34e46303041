-- Each gateway that is named or has asked for its document, with its requests.
-- uses: classify_config_requests, normalize_macs
SELECT mac, count(DISTINCT request_id) AS requests, max(requested_at) AS last_request,
    NULL::VARCHAR AS url_name, false AS name_usable
FROM classify_config_requests
JOIN config_requests USING (request_id)
FULL JOIN (SELECT mac FROM normalize_macs WHERE kind = 'gateway') USING (mac)
WHERE mac IS NOT NULL
GROUP BY mac
