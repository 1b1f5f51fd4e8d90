-- Streamed Silver with the UTC day of each window: the one-minute windows closed by the watermark, max(event_time) - 10 min.
WITH silver AS (
    SELECT to_timestamp(epoch_us(event_time) // 60000000 * 60)      AS window_start,
           to_timestamp(epoch_us(event_time) // 60000000 * 60 + 60) AS window_end,
           customer_id, customer_name, country, segment,
           CAST(sum(quantity) AS BIGINT) AS total_quantity,
           sum(amount) AS total_spend, count(*) AS purchases, avg(amount) AS avg_basket,
           count(*) >= 2 AS is_loyal
    FROM bronze_sales
    WHERE event_time IS NOT NULL
    GROUP BY ALL)
SELECT *, CAST(timezone('UTC', window_start) AS DATE) AS window_day FROM silver
WHERE window_end <= (SELECT max(event_time) FROM bronze_sales) - INTERVAL 10 MINUTE
