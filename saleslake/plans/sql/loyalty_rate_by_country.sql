-- Loyal customer-minute rows per country; the rate is rounded half up in exact arithmetic.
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
SELECT country, windows, loyal_windows,
       CAST((20000 * loyal_windows + windows) // (2 * windows) AS DOUBLE) / 100 AS loyalty_pct
FROM (SELECT country, count(*) AS windows, count(*) FILTER (WHERE is_loyal) AS loyal_windows
      FROM silver GROUP BY country)
ORDER BY loyalty_pct DESC, country ASC NULLS FIRST
