valid_ticks AS (
    SELECT * FROM {ticks}
    WHERE event_id IS NOT NULL AND symbol IS NOT NULL AND event_time IS NOT NULL
      AND isfinite(price) AND price > 0 AND volume >= 0
),
clean AS (
    SELECT event_id, symbol, exchange, price, volume, event_time, source FROM (
        SELECT *, row_number() OVER (
            PARTITION BY symbol, event_time
            ORDER BY event_id, exchange NULLS FIRST, price NULLS FIRST, volume NULLS FIRST, source NULLS FIRST
        ) AS rn
        FROM valid_ticks
    ) WHERE rn = 1
),
bars AS (
    SELECT
        symbol, exchange,
        make_timestamp((epoch_us(event_time) // 60000000) * 60000000) AS window_start,
        make_timestamp((epoch_us(event_time) // 60000000) * 60000000 + 60000000) AS window_end,
        arg_min(price, event_time) AS open_price,
        max(price) AS high_price,
        min(price) AS low_price,
        arg_max(price, event_time) AS close_price,
        ((2 * CAST(sum(CAST(price AS DECIMAL(18, 6))) * 1000000 AS HUGEINT) + 100 * count(*)) // (200 * count(*)))::DOUBLE / 10000 AS avg_price,
        CAST(sum(volume) AS BIGINT) AS total_volume,
        CAST(count(*) AS BIGINT) AS tick_count
    FROM clean
    GROUP BY ALL
),
bars_out AS (
    SELECT symbol, exchange, window_start, window_end, open_price, high_price, low_price, close_price, avg_price,
        round(close_price - open_price, 4) + 0.0 AS price_change,
        round((close_price - open_price) / open_price * 100, 4) + 0.0 AS price_change_pct,
        total_volume, tick_count
    FROM bars
)
