minute_volume AS (
    SELECT symbol, window_start, sum(total_volume) AS v, count(*) AS n FROM {bars} GROUP BY ALL
),
prior AS (
    SELECT symbol, window_start,
        sum(v) OVER (PARTITION BY symbol ORDER BY window_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS vsum,
        sum(n) OVER (PARTITION BY symbol ORDER BY window_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS vn
    FROM minute_volume
),
scored AS (
    SELECT b.*, p.vsum, p.vn
    FROM {bars} b LEFT JOIN prior p ON b.symbol = p.symbol AND b.window_start = p.window_start
),
flagged AS (
    SELECT *,
        coalesce(abs(price_change_pct) >= 1.0, false) AS pf,
        coalesce(vsum > 0 AND total_volume::HUGEINT * vn >= 3 * vsum::HUGEINT, false) AS vf
    FROM scored
),
anomalies_out AS (
    SELECT symbol, exchange, window_start, window_end, open_price, close_price, price_change, price_change_pct,
        total_volume, CASE WHEN vn > 0 THEN sign(vsum) * ((200 * abs(vsum)::HUGEINT + vn) // (2 * vn))::DOUBLE / 100 END AS avg_volume,
        CASE WHEN vsum > 0 THEN sign(total_volume) * ((200 * abs(total_volume)::HUGEINT * vn + vsum) // (2 * vsum))::DOUBLE / 100 ELSE 0.0 END AS volume_ratio,
        CASE WHEN pf AND vf THEN 'PRICE_AND_VOLUME' WHEN pf THEN 'PRICE' ELSE 'VOLUME' END AS anomaly_type
    FROM flagged WHERE pf OR vf
)
