-- uses: numbered_bars
WITH bands AS (
    SELECT
        symbol,
        event_time,
        price,
        if(bar_no >= 20, avg(price) OVER recent, NULL) AS middle_band,
        middle_band + 2 * stddev_pop(price) OVER recent AS upper_band,
        middle_band - 2 * stddev_pop(price) OVER recent AS lower_band
    FROM numbered_bars
    WINDOW recent AS (PARTITION BY symbol ORDER BY event_time ROWS 19 PRECEDING)
)
SELECT
    *,
    CASE
        WHEN middle_band IS NULL THEN NULL
        WHEN price > upper_band + 0.0001 THEN 'above'
        WHEN price < lower_band - 0.0001 THEN 'below'
        ELSE 'inside'
    END AS band_state
FROM bands
