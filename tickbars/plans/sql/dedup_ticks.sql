SELECT event_id, symbol, exchange, price, volume, timezone('UTC', event_time) AS event_time, source FROM (
    SELECT *, row_number() OVER (
        PARTITION BY symbol, event_time
        ORDER BY event_id NULLS LAST, exchange NULLS FIRST, price NULLS FIRST, volume NULLS FIRST, source NULLS FIRST
    ) AS rn
    FROM bronze_ticks
) WHERE rn = 1
