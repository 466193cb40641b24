SELECT (SELECT count(DISTINCT symbol) FROM minute_bars)::BIGINT AS stocks_tracked,
    (SELECT count(*) FROM anomaly_log)::BIGINT AS anomaly_count,
    (SELECT coalesce(sum(total_volume), 0) FROM minute_bars)::BIGINT AS total_volume
