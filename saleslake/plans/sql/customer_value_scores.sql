-- Customers scored 1 to 5: one more for each fifth of all customers with strictly lower values.
WITH customers AS (
    SELECT customer_id, max(event_time) AS last_purchase, count(*) AS purchases, round(sum(amount), 2) AS spend
    FROM bronze_sales WHERE event_time IS NOT NULL AND customer_id IS NOT NULL
    GROUP BY customer_id)
SELECT *,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER () AS INTEGER) AS recency,
       CAST(1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER () AS INTEGER) AS frequency,
       CAST(1 + 5 * (rank() OVER (ORDER BY spend NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS monetary
FROM customers
