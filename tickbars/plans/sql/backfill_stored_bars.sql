WITH
-- include _valid_ticks(ticks=bronze_ticks)
SELECT * FROM bars_out
UNION ALL
SELECT * FROM minute_bars m WHERE NOT EXISTS (
    SELECT 1 FROM bars_out b WHERE b.symbol = m.symbol AND b.exchange IS NOT DISTINCT FROM m.exchange AND b.window_start = m.window_start)
