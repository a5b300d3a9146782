-- The metric table as a database holds it, without NaN and the infinities.
SELECT
    * REPLACE (
        if(isfinite(price), price, NULL) AS price,
        if(isfinite(previous_close), previous_close, NULL) AS previous_close,
        if(isfinite(change_pct), change_pct, NULL) AS change_pct
    )
FROM stock_metrics
