-- Payload texts delivered two or more times.
SELECT value, count(*) AS copies, min(published_at) AS first_published_at,
       max(published_at) AS last_published_at
FROM sale_messages
WHERE value IS NOT NULL
GROUP BY value
HAVING count(*) >= 2
