-- Rows per day key, rows with an event time, rows on another UTC day than the key.
SELECT sale_day, count(*) AS rows, count(event_time) AS with_event_time,
       count(*) FILTER (WHERE event_time IS NOT NULL AND
           strftime(timezone('UTC', event_time), '%Y-%m-%d') IS DISTINCT FROM sale_day)
           AS other_day
FROM bronze_sales
GROUP BY sale_day
