-- Failing-row counts of the seven Bronze checks.
SELECT 'undecoded' AS "check", count(*) FILTER (WHERE sale_id IS NULL AND customer_id IS NULL
        AND product_id IS NULL AND sold_at IS NULL AND quantity IS NULL AND amount IS NULL
        AND customer_name IS NULL AND product_name IS NULL AND category IS NULL
        AND country IS NULL AND segment IS NULL) AS failing FROM bronze_sales
UNION ALL
SELECT 'no_event_time', count(*) FILTER (WHERE event_time IS NULL) FROM bronze_sales
UNION ALL
SELECT 'day_mismatch', count(*) FILTER (WHERE event_time IS NOT NULL AND
       strftime(timezone('UTC', event_time), '%Y-%m-%d') IS DISTINCT FROM sale_day)
FROM bronze_sales
UNION ALL
SELECT 'no_customer', count(*) FILTER (WHERE customer_id IS NULL) FROM bronze_sales
UNION ALL
SELECT 'no_amount', count(*) FILTER (WHERE amount IS NULL) FROM bronze_sales
UNION ALL
SELECT 'non_positive_quantity', count(*) FILTER (WHERE quantity <= 0) FROM bronze_sales
UNION ALL
SELECT 'exact_repeat', (SELECT count(*) FROM bronze_sales)
                     - (SELECT count(*) FROM (SELECT DISTINCT * FROM bronze_sales))
