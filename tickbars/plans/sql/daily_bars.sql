WITH one AS (
    SELECT * FROM minute_bars
    QUALIFY row_number() OVER (PARTITION BY symbol, exchange, window_start ORDER BY window_end DESC, open_price DESC, high_price DESC,
        low_price DESC, close_price DESC, avg_price DESC, price_change DESC, price_change_pct DESC, total_volume DESC, tick_count DESC) = 1
),
days AS (
    SELECT symbol, exchange, (window_start AT TIME ZONE 'UTC')::DATE AS trade_date,
        arg_min(open_price, window_start) AS open_price, max(high_price) AS high_price, min(low_price) AS low_price,
        arg_max(close_price, window_start) AS close_price,
        CASE WHEN sum(tick_count) <> 0 THEN sum(avg_price * tick_count) / sum(tick_count) END AS avg_price,
        sum(total_volume)::BIGINT AS total_volume, sum(tick_count)::BIGINT AS tick_count
    FROM one GROUP BY ALL
)
SELECT symbol, exchange, trade_date, open_price, high_price, low_price, close_price, avg_price,
    lag(close_price) OVER (PARTITION BY symbol, exchange ORDER BY trade_date) AS previous_close,
    round(close_price - open_price, 4) AS price_change,
    CASE WHEN open_price <> 0 THEN round((close_price - open_price) / open_price * 100, 4) END AS price_change_pct,
    total_volume, tick_count
FROM days
