-- Top revenue from till data: assembled sales per (country, segment).
WITH sales AS (
    SELECT l.sale_id, l.customer_id, l.product_id,
           strftime(timezone('UTC', l.sold_at), '%Y-%m-%d %H:%M:%S') AS sold_at,
           l.quantity, CAST(l.unit_price * l.quantity AS DOUBLE) AS amount,
           c.customer_name, p.product_name, p.category, c.country, c.segment
    FROM order_lines l
    JOIN customer_profiles c ON c.customer_id = l.customer_id
    JOIN product_catalog p ON p.product_id = l.product_id)
SELECT country, segment, sum(amount) AS revenue
FROM sales
GROUP BY ALL
ORDER BY revenue DESC NULLS LAST, country ASC NULLS FIRST, segment ASC NULLS FIRST
LIMIT 10
