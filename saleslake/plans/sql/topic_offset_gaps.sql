-- Missing offset ranges per topic partition.
SELECT msg_partition, prev + 1 AS gap_start, msg_offset - 1 AS gap_end,
       msg_offset - prev - 1 AS missing
FROM (SELECT msg_partition, msg_offset,
             lag(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS prev
      FROM sale_messages)
WHERE msg_offset > prev + 1
