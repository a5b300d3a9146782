SELECT symbol, sector
FROM symbol_list
QUALIFY list_position = min(list_position) OVER (PARTITION BY symbol)
