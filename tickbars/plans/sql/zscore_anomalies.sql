WITH rows AS (SELECT *, CASE WHEN isfinite(price_change_pct) THEN price_change_pct END AS move FROM minute_bars),
scored AS (
    SELECT *,
        CASE WHEN min(move) OVER earlier < max(move) OVER earlier
            THEN (move - avg(move) OVER earlier) / stddev_samp(move) OVER earlier END AS price_zscore,
        CASE WHEN min(total_volume) OVER earlier < max(total_volume) OVER earlier
            THEN (total_volume - avg(total_volume) OVER earlier) / stddev_samp(total_volume) OVER earlier END AS volume_zscore
    FROM rows
    WINDOW earlier AS (PARTITION BY symbol ORDER BY window_start RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
)
SELECT symbol, exchange, window_start, window_end, price_change_pct, total_volume, price_zscore, volume_zscore,
    CASE WHEN abs(price_zscore) >= 3 AND volume_zscore >= 3 THEN 'PRICE_AND_VOLUME' WHEN abs(price_zscore) >= 3 THEN 'PRICE' ELSE 'VOLUME' END AS anomaly_type
FROM scored WHERE abs(price_zscore) >= 3 OR volume_zscore >= 3
