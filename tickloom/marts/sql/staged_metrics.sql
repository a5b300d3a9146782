SELECT
    *,
    CASE WHEN change_pct > 0 THEN 'up' WHEN change_pct < 0 THEN 'down' ELSE 'flat' END AS direction
FROM stock_metrics
WHERE symbol IS NOT NULL AND price IS NOT NULL
