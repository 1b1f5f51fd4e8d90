-- Global figures: Silver rows, purchases, revenue and the mean of window baskets.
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
SELECT count(*) AS windows, CAST(sum(purchases) AS BIGINT) AS sales,
       round(sum(total_spend), 2) AS revenue, round(avg(avg_basket), 2) AS avg_basket
FROM silver
