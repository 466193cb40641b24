WITH
-- include _valid_ticks(ticks=bronze_ticks)
SELECT * FROM bars_out
