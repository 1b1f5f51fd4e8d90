-- Revenue and sales per UTC day and category.
SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, category,
       sum(amount) AS revenue, count(*) AS sales
FROM bronze_sales
WHERE event_time IS NOT NULL
GROUP BY ALL
