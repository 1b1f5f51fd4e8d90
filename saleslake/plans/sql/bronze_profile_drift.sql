-- Bronze customer attributes against current profiles: mismatches per attribute.
WITH j AS (
    SELECT b.customer_name AS b_name, b.country AS b_country, b.segment AS b_segment,
           p.customer_id IS NOT NULL AS known,
           p.customer_name AS p_name, p.country AS p_country, p.segment AS p_segment
    FROM bronze_sales b LEFT JOIN customer_profiles p ON p.customer_id = b.customer_id
    WHERE b.customer_id IS NOT NULL)
SELECT 'customer_name' AS attribute,
       count(*) FILTER (WHERE known AND b_name IS DISTINCT FROM p_name) AS mismatched,
       count(*) AS rows FROM j
UNION ALL
SELECT 'country', count(*) FILTER (WHERE known AND b_country IS DISTINCT FROM p_country),
       count(*) FROM j
UNION ALL
SELECT 'segment', count(*) FILTER (WHERE known AND b_segment IS DISTINCT FROM p_segment),
       count(*) FROM j
UNION ALL
SELECT 'no_profile', count(*) FILTER (WHERE NOT known), count(*) FROM j
