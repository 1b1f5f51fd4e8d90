-- Silver recomputed from the Bronze rows of three day keys (text match).
WITH silver AS (
    SELECT to_timestamp(epoch_us(event_time) // 60000000 * 60)      AS window_start,
           to_timestamp(epoch_us(event_time) // 60000000 * 60 + 60) AS window_end,
           customer_id, customer_name, country, segment,
           CAST(sum(quantity) AS BIGINT) AS total_quantity,
           sum(amount) AS total_spend, count(*) AS purchases, avg(amount) AS avg_basket,
           count(*) >= 2 AS is_loyal
    FROM bronze_sales
    WHERE event_time IS NOT NULL AND sale_day IN ('2025-06-10', '2025-06-11', '2025-06-12')
    GROUP BY ALL)
SELECT * FROM silver
