WITH quote_ticks AS (
    SELECT
        md5('{"s":"quote_poller","y":"' || replace(ticker, '.NS', '') || '","t":' || epoch_us(bar_time) || '}') AS event_id,
        replace(ticker, '.NS', '') AS symbol, 'NSE' AS exchange, close AS price,
        try_cast(trunc(volume) AS BIGINT) AS volume, bar_time AS event_time, 'quote_poller' AS source
    FROM quote_polls
    WHERE ticker IN (SELECT ticker FROM instruments WHERE watched) AND isfinite(volume)
),
-- include _valid_ticks(ticks=quote_ticks)
SELECT * FROM bars_out
