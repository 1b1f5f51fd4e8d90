-- Customer ids with two or more distinct (name, country, segment) triples.
SELECT customer_id, count(*) AS variants, CAST(sum(n) AS BIGINT) AS rows
FROM (SELECT customer_id, customer_name, country, segment, count(*) AS n
      FROM bronze_sales WHERE customer_id IS NOT NULL GROUP BY ALL)
GROUP BY customer_id
HAVING count(*) >= 2
