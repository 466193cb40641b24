SELECT symbol, exchange, timezone('UTC', window_start) AS window_start, open_price, high_price, low_price, close_price,
    price_change, price_change_pct, total_volume, tick_count
FROM minute_bars
