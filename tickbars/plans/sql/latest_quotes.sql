SELECT ticker, timezone('UTC', bar_time) AS bar_time, close, volume, timezone('UTC', polled_at) AS polled_at FROM (
    SELECT q.*, row_number() OVER (
        PARTITION BY q.ticker ORDER BY bar_time DESC NULLS LAST, polled_at DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST
    ) AS rn
    FROM quote_polls q WHERE q.ticker IN (SELECT ticker FROM instruments WHERE watched)
) WHERE rn = 1
