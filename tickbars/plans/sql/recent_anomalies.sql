SELECT symbol, exchange, timezone('UTC', window_start) AS window_start, timezone('UTC', window_end) AS window_end, open_price, close_price, price_change, price_change_pct, total_volume, avg_volume, volume_ratio, anomaly_type FROM anomaly_log
ORDER BY window_start DESC NULLS LAST, symbol DESC NULLS LAST, exchange DESC NULLS LAST, window_end DESC NULLS LAST,
    open_price DESC NULLS LAST, close_price DESC NULLS LAST, price_change DESC NULLS LAST, price_change_pct DESC NULLS LAST,
    total_volume DESC NULLS LAST, avg_volume DESC NULLS LAST, volume_ratio DESC NULLS LAST, anomaly_type DESC NULLS LAST
LIMIT 30
