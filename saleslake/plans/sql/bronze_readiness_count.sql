-- The committed Bronze row count.
SELECT count(*) AS rows FROM bronze_sales
