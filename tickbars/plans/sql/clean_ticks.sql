WITH
-- include _valid_ticks(ticks=bronze_ticks)
SELECT event_id, symbol, exchange, price, volume, timezone('UTC', event_time) AS event_time, source FROM clean
