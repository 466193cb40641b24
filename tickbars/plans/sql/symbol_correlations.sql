WITH moves AS (
    SELECT symbol, window_start, list_sum(list_sort(list(price_change_pct))) / count(*) AS move
    FROM (SELECT DISTINCT * FROM minute_bars)
    WHERE isfinite(price_change_pct)
    GROUP BY symbol, window_start
)
SELECT
    a.symbol AS symbol_a,
    b.symbol AS symbol_b,
    count(*) AS common_minutes,
    CASE WHEN min(a.move) < max(a.move) AND min(b.move) < max(b.move) THEN corr(a.move, b.move) END AS correlation
FROM moves a JOIN moves b ON a.window_start = b.window_start AND a.symbol < b.symbol
GROUP BY a.symbol, b.symbol
