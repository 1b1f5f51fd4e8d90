-- Row counts of the five dashboard reports over one Silver snapshot.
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
SELECT 'top_revenue' AS report,
       CAST(least(10, (SELECT count(*) FROM (SELECT DISTINCT country, segment FROM silver)))
            AS BIGINT) AS rows
UNION ALL
SELECT 'recent_trend', count(DISTINCT window_start) FROM silver
WHERE window_start >= to_timestamp(epoch(TIMESTAMP '2025-06-28 00:00:00'))
UNION ALL
SELECT 'loyalty_rate', count(*) FROM (SELECT DISTINCT segment FROM silver)
UNION ALL
SELECT 'one_time_buyers', CAST(least(5, count(*)) AS BIGINT)
FROM (SELECT customer_name, country FROM silver GROUP BY ALL
      HAVING sum(purchases) = 1 AND max(total_spend) > 500)
UNION ALL
SELECT 'totals', 1
