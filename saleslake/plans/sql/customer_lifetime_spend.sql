-- Per customer id over all of Silver: purchases, spend, loyal windows, first and last minute.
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
SELECT customer_id, CAST(sum(purchases) AS BIGINT) AS purchases, sum(total_spend) AS spend,
       count(*) FILTER (WHERE is_loyal) AS loyal_windows,
       min(window_start) AS first_window, max(window_start) AS last_window
FROM silver
GROUP BY customer_id
