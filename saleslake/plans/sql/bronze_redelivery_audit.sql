-- Per UTC event day: rows, copies identical but for the arrival stamp, and their revenue.
WITH timed AS (
    SELECT * EXCLUDE (ingested_at) FROM bronze_sales WHERE event_time IS NOT NULL),
groups AS (
    SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, amount, n
    FROM (SELECT *, count(*) AS n FROM timed GROUP BY ALL)),
copies AS (
    SELECT day, CAST(sum(n - 1) AS BIGINT) AS redelivered,
           sum(amount * (n - 1)) FILTER (WHERE n > 1) AS redelivered_revenue
    FROM groups GROUP BY day)
SELECT d.day, d.rows, coalesce(c.redelivered, 0) AS redelivered, c.redelivered_revenue
FROM (SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, count(*) AS rows
      FROM timed GROUP BY 1) d
LEFT JOIN copies c USING (day)
