SELECT symbol, count(*)::BIGINT AS anomaly_count FROM anomaly_log GROUP BY symbol ORDER BY anomaly_count DESC, symbol
