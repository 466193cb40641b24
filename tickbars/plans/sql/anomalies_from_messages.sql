WITH
-- include _decoded_messages()
,
-- include _valid_ticks(ticks=decoded)
,
-- include _expanding(bars=bars_out)
SELECT * FROM anomalies_out
