SELECT count(*)::BIGINT AS total_anomalies,
    count(*) FILTER (WHERE anomaly_type IN ('PRICE', 'PRICE_AND_VOLUME'))::BIGINT AS price_anomalies,
    count(*) FILTER (WHERE anomaly_type IN ('VOLUME', 'PRICE_AND_VOLUME'))::BIGINT AS volume_anomalies,
    count(*) FILTER (WHERE anomaly_type = 'PRICE_AND_VOLUME')::BIGINT AS combined_anomalies
FROM anomaly_log
