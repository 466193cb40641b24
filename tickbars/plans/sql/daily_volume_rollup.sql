SELECT symbol,
    make_timestamp((epoch_us(window_start) // 86400000000) * 86400000000) AS day_start,
    make_timestamp((epoch_us(window_start) // 86400000000) * 86400000000 + 86400000000) AS day_end,
    CAST(sum(total_volume) AS BIGINT) AS volume_sum, count(*)::BIGINT AS bar_count
FROM minute_bars GROUP BY ALL
