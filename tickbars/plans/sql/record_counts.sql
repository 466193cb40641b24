SELECT (SELECT count(*) FROM minute_bars)::BIGINT AS metrics_records, (SELECT count(*) FROM anomaly_log)::BIGINT AS anomaly_records
