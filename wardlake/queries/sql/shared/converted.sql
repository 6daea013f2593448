-- Every field with what the lenient casts make of it.
SELECT
    *,
    CASE WHEN regexp_full_match(text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity')
        THEN TRY_CAST(text AS DOUBLE) END AS number,
    CASE
        WHEN kind = 'BOOLEAN' THEN (lower(text) = 'true')::BIGINT
        WHEN regexp_full_match(text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
            THEN TRY_CAST(trunc(TRY_CAST(text AS DECIMAL(38, 18))) AS BIGINT)
    END AS whole,
    CASE
        WHEN regexp_full_match(text, '\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-]\d\d:\d\d)')
            THEN make_timestamp(epoch_us(TRY_CAST(text AS TIMESTAMPTZ)))
        WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d(T[\d:.]+)?') THEN TRY_CAST(text AS TIMESTAMP)
    END AS moment
FROM fields
