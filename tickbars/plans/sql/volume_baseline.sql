SELECT symbol, sum(total_volume) / count(*) AS avg_volume, count(*)::BIGINT AS bar_count
FROM minute_bars WHERE window_start < TIMESTAMPTZ '2026-03-05 00:00:00+00'
GROUP BY symbol
