SELECT symbol, timezone('UTC', window_start) AS window_start, timezone('UTC', window_end) AS window_end, price_change
FROM minute_bars
ORDER BY price_change DESC NULLS LAST, symbol NULLS FIRST, exchange NULLS FIRST, window_start NULLS FIRST,
    window_end NULLS FIRST, open_price NULLS FIRST, high_price NULLS FIRST, low_price NULLS FIRST, close_price NULLS FIRST,
    avg_price NULLS FIRST, price_change_pct NULLS FIRST, total_volume NULLS FIRST, tick_count NULLS FIRST
LIMIT 10
