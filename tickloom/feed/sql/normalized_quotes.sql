-- Accepted quotes, with prices in cents and the change in ten-thousandths of a percent.
-- uses: screened_quotes
SELECT
    symbol,
    observed_at,
    (last_price::VARCHAR::DECIMAL(30, 2) * 100)::HUGEINT AS cents,
    (previous_close::VARCHAR::DECIMAL(30, 2) * 100)::HUGEINT AS close_cents,
    round(((cents - close_cents) * 10000000 // close_cents) / 10)::HUGEINT AS change_units,
    trunc(coalesce(three_month_average_volume, 0))::BIGINT AS volume,
    trunc(coalesce(market_cap, 0))::BIGINT AS market_cap
FROM screened_quotes
WHERE reject_reason IS NULL
