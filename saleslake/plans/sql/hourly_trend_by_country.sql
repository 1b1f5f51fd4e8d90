-- Revenue and sales per UTC hour and country over the whole period.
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
SELECT to_timestamp(epoch_us(window_start) // 3600000000 * 3600) AS hour, country,
       sum(total_spend) AS revenue, CAST(sum(purchases) AS BIGINT) AS sales
FROM silver
GROUP BY 1, 2
