WITH labelled AS (
    SELECT *, CASE
        WHEN event_id IS NULL THEN 'missing_event_id'
        WHEN symbol IS NULL THEN 'missing_symbol'
        WHEN event_time IS NULL THEN 'missing_event_time'
        WHEN price IS NULL OR NOT isfinite(price) OR price <= 0 THEN 'bad_price'
        WHEN volume IS NULL OR volume < 0 THEN 'bad_volume'
    END AS reason
    FROM bronze_ticks
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY symbol, event_time
        ORDER BY event_id, exchange NULLS FIRST, price NULLS FIRST, volume NULLS FIRST, source NULLS FIRST
    ) AS rn
    FROM labelled WHERE reason IS NULL
)
SELECT event_id, symbol, exchange, price, volume, timezone('UTC', event_time) AS event_time, source, reason
FROM labelled WHERE reason IS NOT NULL
UNION ALL
SELECT event_id, symbol, exchange, price, volume, timezone('UTC', event_time) AS event_time, source, 'duplicate'
FROM ranked WHERE rn > 1
