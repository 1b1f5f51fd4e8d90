-- Old and new Bronze rows under the wider layout.
SELECT *, CAST(NULL AS VARCHAR) AS channel, CAST(NULL AS VARCHAR) AS currency
FROM bronze_sales
UNION ALL
SELECT * FROM bronze_sales_v2
