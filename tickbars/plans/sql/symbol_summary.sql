SELECT symbol,
    ((2 * CAST(sum(CAST(avg_price AS DECIMAL(30, 8))) * 100000000 AS HUGEINT) + 1000000 * count(*)) // (2000000 * count(*)))::DOUBLE / 100 AS avg_price,
    round(min(low_price), 2) + 0.0 AS lowest_price,
    round(max(high_price), 2) + 0.0 AS highest_price,
    CAST(sum(total_volume) AS BIGINT) AS total_volume
FROM minute_bars GROUP BY symbol
ORDER BY total_volume DESC, symbol
