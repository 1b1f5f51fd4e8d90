-- Global figures over Silver rebuilt from Bronze as ingested up to 2025-06-15 12:00 UTC.
WITH silver AS (
    SELECT to_timestamp(epoch_us(event_time) // 60000000 * 60) AS window_start,
           customer_id, customer_name, country, segment,
           sum(amount) AS total_spend, count(*) AS purchases, avg(amount) AS avg_basket
    FROM bronze_sales
    WHERE event_time IS NOT NULL
      AND ingested_at <= to_timestamp(epoch(TIMESTAMP '2025-06-15 12:00:00'))
    GROUP BY ALL)
SELECT count(*) AS windows, CAST(sum(purchases) AS BIGINT) AS sales,
       round(sum(total_spend), 2) AS revenue, round(avg(avg_basket), 2) AS avg_basket
FROM silver
