-- Customer ids (null a value) holding at least one percent of all Bronze rows, exactly.
SELECT customer_id, count(*) AS rows, count(*) / (SELECT count(*) FROM bronze_sales) AS share
FROM bronze_sales
GROUP BY customer_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM bronze_sales)
