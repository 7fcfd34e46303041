-- uses: placed_measurements, humidity_metrics
WITH humid AS (
    SELECT id, ts, gateway_id, placement, absolute_humidity AS water
    FROM placed_measurements JOIN humidity_metrics USING (id)
    WHERE water IS NOT NULL
), outside AS (
    SELECT * FROM humid
    WHERE placement = 'outdoor'
    QUALIFY id = max(id) OVER (PARTITION BY gateway_id, ts)
)
SELECT i.id, i.water AS indoor, if(o.ts >= i.ts - INTERVAL 60 MINUTE, o.id, NULL) AS outdoor_id,
    if(outdoor_id IS NULL, NULL, o.water) AS outdoor, outdoor < indoor AS airing_dries
FROM humid i ASOF LEFT JOIN outside o ON o.gateway_id = i.gateway_id AND i.ts >= o.ts
WHERE i.placement IN ('room', 'greenhouse')
