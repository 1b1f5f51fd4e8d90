-- Per store and day: the latest delivered file's lines, units and revenue, and what it replaced.
WITH lines AS (SELECT *, CAST(timezone('UTC', sold_at) AS DATE) AS day FROM store_lines),
newest AS (
    SELECT store_id, day, max(delivered_at) AS newest, count(DISTINCT delivered_at) AS deliveries
    FROM lines GROUP BY ALL)
SELECT store_id, day, deliveries,
       count(*) FILTER (WHERE delivered_at = newest) AS lines,
       CAST(sum(quantity) FILTER (WHERE delivered_at = newest) AS BIGINT) AS units,
       sum(unit_price * quantity) FILTER (WHERE delivered_at = newest) AS revenue,
       count(*) FILTER (WHERE delivered_at < newest) AS replaced_lines
FROM lines JOIN newest USING (store_id, day)
GROUP BY ALL
