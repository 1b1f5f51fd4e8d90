-- The eleven typed sale fields of every message, decoded strictly by JSON token type.
WITH doc AS (
    SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT'
                   THEN CAST(value AS JSON) END AS j
    FROM sale_messages),
decoded AS (
    SELECT *,
        CASE WHEN json_type(j, '$.sale_id') IN ('BIGINT', 'UBIGINT')
             THEN TRY_CAST(json_extract(j, '$.sale_id') AS INTEGER) END AS sale_id,
        CASE WHEN json_type(j, '$.customer_id') IN ('BIGINT', 'UBIGINT')
             THEN TRY_CAST(json_extract(j, '$.customer_id') AS INTEGER) END AS customer_id,
        CASE WHEN json_type(j, '$.product_id') IN ('BIGINT', 'UBIGINT')
             THEN TRY_CAST(json_extract(j, '$.product_id') AS INTEGER) END AS product_id,
        CASE WHEN json_type(j, '$.sold_at') = 'VARCHAR'
             THEN json_extract_string(j, '$.sold_at') END AS sold_at,
        CASE WHEN json_type(j, '$.quantity') IN ('BIGINT', 'UBIGINT')
             THEN TRY_CAST(json_extract(j, '$.quantity') AS INTEGER) END AS quantity,
        CASE WHEN json_type(j, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             THEN CAST(json_extract(j, '$.amount') AS DOUBLE) END AS amount,
        CASE WHEN json_type(j, '$.customer_name') = 'VARCHAR'
             THEN json_extract_string(j, '$.customer_name') END AS customer_name,
        CASE WHEN json_type(j, '$.product_name') = 'VARCHAR'
             THEN json_extract_string(j, '$.product_name') END AS product_name,
        CASE WHEN json_type(j, '$.category') = 'VARCHAR'
             THEN json_extract_string(j, '$.category') END AS category,
        CASE WHEN json_type(j, '$.country') = 'VARCHAR'
             THEN json_extract_string(j, '$.country') END AS country,
        CASE WHEN json_type(j, '$.segment') = 'VARCHAR'
             THEN json_extract_string(j, '$.segment') END AS segment
    FROM doc),
bronze AS (
    SELECT sale_id, customer_id, product_id, sold_at, quantity, amount, customer_name,
           product_name, category, country, segment,
           coalesce(timezone('UTC', try_strptime(sold_at, '%Y-%m-%d %H:%M:%S')),
                    try_strptime(sold_at, '%Y-%m-%dT%H:%M:%S%z')) AS event_time,
           to_timestamp(epoch(TIMESTAMP '2025-07-05 00:00:00')) AS ingested_at,
           substring(sold_at, 1, 10) AS sale_day,
           msg_partition, msg_offset, published_at, value
    FROM decoded)
SELECT sale_id, customer_id, product_id, sold_at, quantity, amount, customer_name,
       product_name, category, country, segment
FROM decoded
