WITH
-- include _decoded_messages()
,
marked AS (
    SELECT *, max(event_time) OVER (
        ORDER BY "timestamp", "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - INTERVAL 10 MINUTE AS watermark
    FROM decoded
)
SELECT "partition", "offset", symbol, timezone('UTC', event_time) AS event_time,
    timezone('UTC', "timestamp") AS "timestamp", timezone('UTC', watermark) AS watermark
FROM marked WHERE event_time <= watermark
