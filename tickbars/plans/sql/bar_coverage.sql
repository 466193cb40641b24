WITH minutes AS (
    SELECT window_start, CAST(timezone('UTC', window_start) AS DATE) AS trade_date,
        row_number() OVER (PARTITION BY CAST(timezone('UTC', window_start) AS DATE) ORDER BY window_start) AS place
    FROM (SELECT DISTINCT window_start FROM minute_bars)
), grid AS (
    SELECT i.instrument_id, i.symbol, m.*, EXISTS (SELECT 1 FROM minute_bars b WHERE b.symbol = i.symbol AND b.window_start = m.window_start) AS has_bar
    FROM instruments i CROSS JOIN minutes m WHERE i.watched
), runs AS (
    SELECT *, place - row_number() OVER (PARTITION BY instrument_id, trade_date, has_bar ORDER BY place) AS run FROM grid
), gaps AS (
    SELECT instrument_id, trade_date, count(*) AS size, min(window_start) AS start FROM runs WHERE NOT has_bar GROUP BY instrument_id, trade_date, run
    QUALIFY row_number() OVER (PARTITION BY instrument_id, trade_date ORDER BY count(*) DESC, min(window_start)) = 1
)
SELECT instrument_id, symbol, trade_date, count(*) AS market_minutes, count(*) FILTER (has_bar) AS bar_minutes,
    coalesce(any_value(size), 0) AS longest_gap, timezone('UTC', any_value(start)) AS gap_start
FROM grid LEFT JOIN gaps USING (instrument_id, trade_date) GROUP BY instrument_id, symbol, trade_date
