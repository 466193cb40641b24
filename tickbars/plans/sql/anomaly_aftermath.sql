WITH
-- include _one_bar_per_minute()
, asked AS (
    SELECT *, row_number() OVER () AS id FROM (SELECT DISTINCT * FROM anomaly_log), (VALUES (5), (15), (60)) h(horizon_minutes)
), met AS (
    SELECT a.id, max(b.window_start) AS later_start, arg_max(b.close_price, b.window_start) AS later_close
    FROM asked a JOIN one_bar b ON b.symbol = a.symbol AND b.exchange IS NOT DISTINCT FROM a.exchange
        AND b.window_start > a.window_start AND b.window_start <= a.window_start + to_minutes(a.horizon_minutes)
    GROUP BY a.id
)
SELECT symbol, exchange, timezone('UTC', window_start) AS window_start, anomaly_type, price_change_pct, close_price, horizon_minutes,
    timezone('UTC', later_start) AS later_start, later_close, CASE WHEN close_price <> 0 THEN (later_close - close_price) / close_price * 100 END AS later_change_pct
FROM asked LEFT JOIN met USING (id)
