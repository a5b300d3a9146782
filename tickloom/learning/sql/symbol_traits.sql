-- The points that are grouped into segments.
-- uses: final_bars
SELECT
    symbol,
    median(ln(price)) AS log_price,
    median(abs(change_pct)) AS abs_change,
    median(ln(volume)) AS log_volume
FROM final_bars
WHERE isfinite(change_pct) AND volume > 0
GROUP BY symbol
HAVING count(*) >= 10
