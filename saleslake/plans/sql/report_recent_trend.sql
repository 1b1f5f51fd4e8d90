-- Revenue and sales per minute from 24 hours before 2025-06-29 00:00 UTC on.
WITH silver AS (
    SELECT to_timestamp(epoch_us(event_time) // 60000000 * 60)      AS window_start,
           to_timestamp(epoch_us(event_time) // 60000000 * 60 + 60) AS window_end,
           customer_id, customer_name, country, segment,
           CAST(sum(quantity) AS BIGINT) AS total_quantity,
           sum(amount)                   AS total_spend,
           count(*)                      AS purchases,
           avg(amount)                   AS avg_basket,
           count(*) >= 2                 AS is_loyal
    FROM bronze_sales
    WHERE event_time IS NOT NULL
    GROUP BY ALL)
SELECT window_start, sum(total_spend) AS revenue, CAST(sum(purchases) AS BIGINT) AS sales
FROM silver
WHERE window_start >= to_timestamp(epoch(TIMESTAMP '2025-06-28 00:00:00'))
GROUP BY window_start
ORDER BY window_start
