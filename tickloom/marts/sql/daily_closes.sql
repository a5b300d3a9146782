-- uses: final_bars
SELECT *
FROM final_bars
QUALIFY event_time = max(event_time) OVER (PARTITION BY symbol, trade_day)
