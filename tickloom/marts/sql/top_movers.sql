-- uses: daily_closes
SELECT
    trade_day,
    if(change_pct > 0, 'gainer', 'loser') AS side,
    (row_number() OVER (PARTITION BY trade_day, side ORDER BY abs(change_pct) DESC, symbol))::INT
        AS place,
    symbol,
    price AS close_price,
    change_pct
FROM daily_closes
WHERE isfinite(change_pct) AND change_pct <> 0
QUALIFY place <= 10
