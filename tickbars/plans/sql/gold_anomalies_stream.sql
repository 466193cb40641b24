SELECT symbol, exchange, timezone('UTC', window_start) AS window_start, timezone('UTC', window_end) AS window_end, open_price, close_price, price_change, price_change_pct, total_volume,
    NULL::DOUBLE AS avg_volume, 0.0::DOUBLE AS volume_ratio, 'PRICE' AS anomaly_type
FROM minute_bars WHERE abs(price_change_pct) >= 1.0
