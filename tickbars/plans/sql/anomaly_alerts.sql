WITH marked AS (
    SELECT *, CASE WHEN window_start - lag(window_start) OVER (PARTITION BY symbol ORDER BY window_start) <= INTERVAL 10 MINUTE THEN 0 ELSE 1 END AS fresh
    FROM (SELECT DISTINCT * FROM anomaly_log)
), bursts AS (
    SELECT *, sum(fresh) OVER (PARTITION BY symbol ORDER BY window_start RANGE UNBOUNDED PRECEDING) AS burst FROM marked
)
SELECT symbol, timezone('UTC', min(window_start)) AS alert_start, timezone('UTC', max(window_end)) AS alert_end, count(*) AS anomaly_count,
    count(*) FILTER (anomaly_type IN ('PRICE', 'PRICE_AND_VOLUME')) AS price_anomalies,
    count(*) FILTER (anomaly_type IN ('VOLUME', 'PRICE_AND_VOLUME')) AS volume_anomalies,
    first(price_change_pct ORDER BY abs(price_change_pct) DESC, price_change_pct DESC) FILTER (isfinite(price_change_pct)) AS largest_move_pct,
    max(volume_ratio) FILTER (isfinite(volume_ratio)) AS largest_volume_ratio
FROM bursts GROUP BY symbol, burst
