SELECT symbol, timezone('UTC', max(window_end)) AS latest_window_end, count(*)::BIGINT AS bar_rows FROM minute_bars GROUP BY symbol
