-- Streamed Silver with UTC-day windows: the days closed by the watermark.
WITH silver AS (
    SELECT to_timestamp(epoch_us(event_time) // 86400000000 * 86400)         AS window_start,
           to_timestamp(epoch_us(event_time) // 86400000000 * 86400 + 86400) AS window_end,
           customer_id, customer_name, country, segment,
           CAST(sum(quantity) AS BIGINT) AS total_quantity,
           sum(amount) AS total_spend, count(*) AS purchases, avg(amount) AS avg_basket,
           count(*) >= 2 AS is_loyal
    FROM bronze_sales
    WHERE event_time IS NOT NULL
    GROUP BY ALL)
SELECT * FROM silver
WHERE window_end <= (SELECT max(event_time) FROM bronze_sales) - INTERVAL 10 MINUTE
