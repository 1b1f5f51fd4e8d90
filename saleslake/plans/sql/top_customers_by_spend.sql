-- The ten customer ids with the highest spend and their share of all revenue.
WITH rows AS (
    SELECT * FROM bronze_sales WHERE event_time IS NOT NULL AND customer_id IS NOT NULL),
per AS (
    SELECT customer_id, sum(amount) AS spend, count(*) AS purchases FROM rows GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY spend DESC NULLS LAST, customer_id) AS INTEGER) AS rank,
       customer_id, spend, purchases, spend / (SELECT sum(amount) FROM rows) AS share
FROM per
ORDER BY rank
LIMIT 10
