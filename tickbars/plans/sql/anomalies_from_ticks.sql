WITH
-- include _valid_ticks(ticks=bronze_ticks)
,
-- include _expanding(bars=bars_out)
SELECT * FROM anomalies_out
