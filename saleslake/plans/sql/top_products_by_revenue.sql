-- The twenty product ids with the most revenue, with units and sales.
WITH per AS (
    SELECT product_id, sum(amount) AS revenue, CAST(sum(quantity) AS BIGINT) AS units,
           count(*) AS sales
    FROM bronze_sales
    WHERE event_time IS NOT NULL AND product_id IS NOT NULL
    GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_id) AS INTEGER) AS rank,
       product_id, revenue, units, sales
FROM per
ORDER BY rank
LIMIT 20
