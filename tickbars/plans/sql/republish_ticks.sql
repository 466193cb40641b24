SELECT encode(symbol) AS key, event_id, symbol, exchange, price, volume, timezone('UTC', event_time) AS event_time, source
FROM bronze_ticks
