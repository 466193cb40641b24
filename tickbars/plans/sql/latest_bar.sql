SELECT symbol, exchange, timezone('UTC', window_start) AS window_start, timezone('UTC', window_end) AS window_end, close_price, price_change, price_change_pct, total_volume, tick_count
FROM minute_bars ORDER BY window_start DESC NULLS LAST, symbol DESC NULLS LAST, exchange DESC NULLS LAST, window_end DESC NULLS LAST, open_price DESC NULLS LAST, high_price DESC NULLS LAST, low_price DESC NULLS LAST, close_price DESC NULLS LAST, avg_price DESC NULLS LAST, price_change DESC NULLS LAST, price_change_pct DESC NULLS LAST, total_volume DESC NULLS LAST, tick_count DESC NULLS LAST LIMIT 1
