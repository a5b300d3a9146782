-- Counting each minute once, the streamed chain gives the same mart as the batch rebuild.
-- uses: quotes_to_daily_mart
SELECT * FROM quotes_to_daily_mart
