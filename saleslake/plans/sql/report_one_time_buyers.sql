-- Up to five (name, country) pairs with exactly one purchase ever, worth more than 500.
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
SELECT customer_name, country, max(total_spend) AS max_sale,
       CAST(sum(purchases) AS BIGINT) AS purchases
FROM silver
GROUP BY customer_name, country
HAVING sum(purchases) = 1 AND max(total_spend) > 500
ORDER BY max_sale DESC, customer_name ASC NULLS FIRST, country ASC NULLS FIRST
LIMIT 5
