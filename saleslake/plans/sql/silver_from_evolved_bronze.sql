-- Batch Silver over old and new Bronze rows together.
WITH bronze AS (
    SELECT customer_id, customer_name, country, segment, quantity, amount, event_time
    FROM bronze_sales
    UNION ALL
    SELECT customer_id, customer_name, country, segment, quantity, amount, event_time
    FROM bronze_sales_v2)
SELECT to_timestamp(epoch_us(event_time) // 60000000 * 60)      AS window_start,
       to_timestamp(epoch_us(event_time) // 60000000 * 60 + 60) AS window_end,
       customer_id, customer_name, country, segment,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       sum(amount) AS total_spend, count(*) AS purchases, avg(amount) AS avg_basket,
       count(*) >= 2 AS is_loyal
FROM bronze
WHERE event_time IS NOT NULL
GROUP BY ALL
