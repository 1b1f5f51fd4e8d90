-- Customers by the day of their first purchase, and how many buy again on each later day.
WITH sales AS (
    SELECT customer_id, CAST(timezone('UTC', event_time) AS DATE) AS day, amount
    FROM bronze_sales WHERE event_time IS NOT NULL AND customer_id IS NOT NULL),
cohorts AS (SELECT customer_id, min(day) AS cohort_day FROM sales GROUP BY customer_id),
sizes AS (SELECT cohort_day, count(*) AS customers FROM cohorts GROUP BY cohort_day),
active AS (
    SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS day_no,
           count(DISTINCT customer_id) AS active, sum(amount) AS spend
    FROM sales JOIN cohorts USING (customer_id) GROUP BY ALL)
SELECT cohort_day, day_no, customers, active,
       CAST((20000 * active + customers) // (2 * customers) AS DOUBLE) / 100 AS retention_pct, spend
FROM active JOIN sizes USING (cohort_day)
