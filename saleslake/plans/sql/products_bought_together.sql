-- Pairs of products in one customer's basket of a UTC day, and their lift over chance.
WITH items AS (
    SELECT DISTINCT customer_id, CAST(timezone('UTC', event_time) AS DATE) AS day, product_id
    FROM bronze_sales
    WHERE event_time IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL),
baskets AS (SELECT product_id, count(*) AS n FROM items GROUP BY 1),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together
    FROM items a JOIN items b ON a.customer_id = b.customer_id AND a.day = b.day AND a.product_id < b.product_id
    GROUP BY 1, 2)
SELECT product_a, product_b, together, a.n AS baskets_a, b.n AS baskets_b,
       together * (SELECT count(*) FROM (SELECT DISTINCT customer_id, day FROM items)) / (a.n * b.n) AS lift
FROM pairs JOIN baskets a ON a.product_id = product_a JOIN baskets b ON b.product_id = product_b
