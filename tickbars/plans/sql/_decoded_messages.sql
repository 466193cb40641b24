msg_text AS (
    SELECT *, regexp_replace(
        try(decode(value)),
        '(:\s*)([-+]?(?:NaN|Infinity))(\s*[,}])', '\1"__token\2__"\3', 'g') AS _txt
    FROM tick_messages
),
msg_json AS (
    SELECT *, CASE WHEN json_valid(_txt) AND json_type(_txt::JSON) = 'OBJECT' THEN _txt::JSON END AS _j
    FROM msg_text
),
msg_fields AS (
    SELECT *,
        json_type(_j, '$.price') AS _pt, json_extract_string(_j, '$.price') AS _ps,
        json_type(_j, '$.volume') AS _vt,
        json_type(_j, '$.event_time') AS _tt, json_extract_string(_j, '$.event_time') AS _ts
    FROM msg_json
),
decoded AS (
    SELECT
        "partition", "offset", "timestamp", key,
        json_extract_string(_j, '$.event_id') AS event_id,
        json_extract_string(_j, '$.symbol') AS symbol,
        json_extract_string(_j, '$.exchange') AS exchange,
        CASE
            WHEN _pt IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN try_cast(_ps AS DOUBLE)
            WHEN _pt = 'VARCHAR' AND _ps = '__tokenNaN__' THEN 'NaN'::DOUBLE
            WHEN _pt = 'VARCHAR' AND _ps IN ('__tokenInfinity__', '__token+Infinity__') THEN 'Infinity'::DOUBLE
            WHEN _pt = 'VARCHAR' AND _ps = '__token-Infinity__' THEN '-Infinity'::DOUBLE
        END AS price,
        CASE WHEN _vt IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(_j, '$.volume') AS BIGINT) END AS volume,
        CASE
            WHEN _tt IN ('BIGINT', 'UBIGINT') THEN to_timestamp(try_cast(_ts AS BIGINT))
            WHEN _tt = 'VARCHAR' AND regexp_matches(_ts, '(Z|[+-]\d\d:?\d\d)$') THEN try_cast(_ts AS TIMESTAMPTZ)
            WHEN _tt = 'VARCHAR' THEN try_cast(_ts || '+00:00' AS TIMESTAMPTZ)
        END AS event_time,
        json_extract_string(_j, '$.source') AS source
    FROM msg_fields
)
