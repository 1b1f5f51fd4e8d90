-- Bronze as ingested up to 2025-06-15 12:00 UTC.
SELECT * FROM bronze_sales
WHERE ingested_at <= to_timestamp(epoch(TIMESTAMP '2025-06-15 12:00:00'))
