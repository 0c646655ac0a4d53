-- Stored rows, distinct events, and events whose copies differ, per table and day.
WITH copy AS (
  SELECT 'order_fills' AS table_name, evt_block_time::DATE AS day, evt_tx_hash AS tx, evt_index AS i, hash(f) AS content FROM order_fills f
  UNION ALL SELECT 'token_transfers', block_time::DATE, tx_hash, evt_index, hash(t) FROM token_transfers t
  UNION ALL SELECT 'event_logs', block_time::DATE, tx_hash, log_index, hash(l) FROM event_logs l
), event AS (
  SELECT table_name, day, tx, i, count(*) AS n, count(DISTINCT content) AS versions FROM copy GROUP BY ALL
)
SELECT table_name, day, sum(n)::BIGINT AS rows, count(*) AS events, (sum(n) - count(*))::BIGINT AS extra,
       count(*) FILTER (versions > 1) AS conflicting
FROM event GROUP BY ALL
