WITH keyed AS (
    SELECT b.*, count(*) OVER (PARTITION BY symbol, exchange, window_start) AS key_rows FROM minute_bars b
),
rules AS (
    SELECT *, unnest([
        CASE WHEN coalesce(NOT (epoch_us(window_start) % 60000000 = 0 AND window_end = window_start + INTERVAL 1 MINUTE), true) THEN 'window' END,
        CASE WHEN coalesce(NOT (low_price <= high_price AND open_price BETWEEN low_price AND high_price
            AND close_price BETWEEN low_price AND high_price), true) THEN 'range' END,
        CASE WHEN coalesce(NOT (abs(price_change - round(close_price - open_price, 4)) <= 0.00005
            AND abs(price_change_pct - round((close_price - open_price) / open_price * 100, 4)) <= 0.00005), true) THEN 'change' END,
        CASE WHEN coalesce(NOT (tick_count >= 1 AND total_volume >= 0), true) THEN 'count' END,
        CASE WHEN key_rows > 1 THEN 'repeated_key' END
    ]) AS rule
    FROM keyed
)
SELECT symbol, exchange, timezone('UTC', window_start) AS window_start, timezone('UTC', window_end) AS window_end, open_price, high_price, low_price, close_price, avg_price, price_change, price_change_pct, total_volume, tick_count, rule FROM rules WHERE rule IS NOT NULL
