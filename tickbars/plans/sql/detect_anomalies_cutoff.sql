WITH batch AS (
    SELECT * FROM minute_bars WHERE window_start >= TIMESTAMPTZ '2026-03-06 00:00:00+00'
),
baseline AS (
    SELECT symbol, sum(total_volume) AS vsum, count(*) AS vn FROM minute_bars
    WHERE window_start < (SELECT min(window_start) FROM batch) GROUP BY symbol
),
scored AS (
    SELECT b.*, s.vsum, s.vn
    FROM batch b LEFT JOIN baseline s ON b.symbol = s.symbol
),
flagged AS (
    SELECT *, coalesce(abs(price_change_pct) >= 1.0, false) AS pf, coalesce(vsum > 0 AND total_volume::HUGEINT * vn >= 3 * vsum::HUGEINT, false) AS vf FROM scored
)
SELECT symbol, exchange, timezone('UTC', window_start) AS window_start, timezone('UTC', window_end) AS window_end, open_price, close_price, price_change, price_change_pct,
    total_volume, CASE WHEN vn > 0 THEN sign(vsum) * ((200 * abs(vsum)::HUGEINT + vn) // (2 * vn))::DOUBLE / 100 END AS avg_volume,
        CASE WHEN vsum > 0 THEN sign(total_volume) * ((200 * abs(total_volume)::HUGEINT * vn + vsum) // (2 * vsum))::DOUBLE / 100 ELSE 0.0 END AS volume_ratio,
    CASE WHEN pf AND vf THEN 'PRICE_AND_VOLUME' WHEN pf THEN 'PRICE' ELSE 'VOLUME' END AS anomaly_type
FROM flagged WHERE pf OR vf
