-- uses: latest_revisions
SELECT
    *,
    event_time::DATE AS trade_day,
    CASE WHEN change_pct > 0 THEN 'up' WHEN change_pct < 0 THEN 'down' ELSE 'flat' END AS direction
FROM latest_revisions
WHERE symbol IS NOT NULL AND event_time IS NOT NULL AND price > 0 AND price <= 100000
