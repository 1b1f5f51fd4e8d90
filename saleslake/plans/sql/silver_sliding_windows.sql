-- Silver over ten-minute windows starting every five minutes: each row in two windows.
WITH rows AS (
    SELECT epoch_us(event_time) // 300000000 * 300 - shift * 300 AS start_s, *
    FROM bronze_sales, (VALUES (0), (1)) AS shifts(shift)
    WHERE event_time IS NOT NULL)
SELECT to_timestamp(start_s) AS window_start, to_timestamp(start_s + 600) AS window_end,
       customer_id, customer_name, country, segment,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       sum(amount) AS total_spend, count(*) AS purchases, avg(amount) AS avg_basket,
       count(*) >= 2 AS is_loyal
FROM rows
GROUP BY start_s, customer_id, customer_name, country, segment
