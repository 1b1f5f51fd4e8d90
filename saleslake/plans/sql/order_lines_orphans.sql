-- Distinct order lines with an unknown customer, product or both.
SELECT DISTINCT l.sale_id, l.customer_id, l.product_id,
       CASE WHEN c.customer_id IS NULL AND p.product_id IS NULL THEN 'customer_and_product'
            WHEN c.customer_id IS NULL THEN 'customer' ELSE 'product' END AS reason
FROM order_lines l
LEFT JOIN customer_profiles c ON c.customer_id = l.customer_id
LEFT JOIN product_catalog p ON p.product_id = l.product_id
WHERE c.customer_id IS NULL OR p.product_id IS NULL
