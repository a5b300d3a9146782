-- uses: screened_quotes
SELECT symbol, observed_at, * EXCLUDE (symbol, observed_at)
FROM screened_quotes
WHERE reject_reason IS NOT NULL
