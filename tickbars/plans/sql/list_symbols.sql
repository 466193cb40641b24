SELECT DISTINCT symbol FROM minute_bars WHERE symbol IS NOT NULL ORDER BY symbol
