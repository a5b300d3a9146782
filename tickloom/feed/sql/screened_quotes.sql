SELECT
    *,
    CASE
        WHEN last_price IS NULL OR previous_close IS NULL THEN 'missing_price'
        WHEN NOT isfinite(last_price) OR NOT isfinite(previous_close) THEN 'non_finite_price'
        WHEN abs(previous_close) < 0.005 THEN 'zero_previous_close'
        WHEN abs(three_month_average_volume) >= 2 ** 63 THEN 'bad_volume'
        WHEN abs(market_cap) >= 2 ** 63 THEN 'bad_market_cap'
    END AS reject_reason
FROM vendor_quotes
