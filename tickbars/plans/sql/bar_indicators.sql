WITH
-- include _one_bar_per_minute()
, moves AS (
    SELECT *, ln(close_price / lag(close_price) OVER (PARTITION BY symbol, exchange ORDER BY window_start)) AS move
    FROM one_bar WHERE close_price > 0 AND isfinite(close_price)
), spans AS (
    SELECT symbol, exchange, window_start, close_price, count(*) OVER (w ROWS 19 PRECEDING) AS span_bars,
        avg(close_price) OVER (w ROWS 19 PRECEDING) AS moving_average, stddev_samp(move) OVER (w ROWS 18 PRECEDING) AS volatility
    FROM moves WINDOW w AS (PARTITION BY symbol, exchange ORDER BY window_start)
)
SELECT symbol, exchange, timezone('UTC', window_start) AS window_start, close_price, span_bars, moving_average,
    (close_price - moving_average) / moving_average * 100 AS deviation_pct, volatility FROM spans
