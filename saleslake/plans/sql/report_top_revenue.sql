-- The ten (country, segment) pairs with the most revenue.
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
SELECT country, segment, sum(total_spend) AS revenue
FROM silver
GROUP BY ALL
ORDER BY revenue DESC NULLS LAST, country ASC NULLS FIRST, segment ASC NULLS FIRST
LIMIT 10
