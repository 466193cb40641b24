WITH
-- include _decoded_messages()
,
-- include _valid_ticks(ticks=decoded)
SELECT * FROM bars_out
