one_bar AS (
    SELECT * FROM minute_bars
    QUALIFY row_number() OVER (PARTITION BY symbol, exchange, window_start ORDER BY window_end DESC, open_price DESC, high_price DESC, low_price DESC,
        close_price DESC, avg_price DESC, price_change DESC, price_change_pct DESC, total_volume DESC, tick_count DESC) = 1
)
