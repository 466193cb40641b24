WITH
-- include _valid_ticks(ticks=bronze_ticks)
SELECT
    (SELECT count(*) FROM bronze_ticks)::BIGINT AS raw_ticks,
    (SELECT count(*) FROM valid_ticks)::BIGINT AS valid_ticks,
    (SELECT count(*) FROM clean)::BIGINT AS clean_ticks,
    (SELECT count(*) FROM bars)::BIGINT AS bars,
    (SELECT count(*) FROM bars WHERE tick_count > 1)::BIGINT AS multi_tick_bars
