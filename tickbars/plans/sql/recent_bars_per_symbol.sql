SELECT symbol, rank::INTEGER AS rank, exchange, timezone('UTC', window_start) AS window_start, open_price, high_price, low_price,
    close_price, avg_price, price_change, price_change_pct, total_volume, tick_count
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY window_start DESC NULLS LAST, exchange DESC NULLS LAST, window_end DESC NULLS LAST, open_price DESC NULLS LAST, high_price DESC NULLS LAST, low_price DESC NULLS LAST, close_price DESC NULLS LAST, avg_price DESC NULLS LAST, price_change DESC NULLS LAST, price_change_pct DESC NULLS LAST, total_volume DESC NULLS LAST, tick_count DESC NULLS LAST) AS rank FROM minute_bars)
WHERE rank <= 30
