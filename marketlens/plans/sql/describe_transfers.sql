-- Count, mean, sample deviation, min, interpolated quartiles and max of each numeric transfer column.
WITH v AS (
  SELECT 'block_number' AS "column", CAST(block_number AS DOUBLE) AS x FROM token_transfers
  UNION ALL SELECT 'evt_index', CAST(evt_index AS DOUBLE) FROM token_transfers
  UNION ALL SELECT 'amount_usd', amount_usd FROM token_transfers
)
SELECT "column", CAST(count(x) AS BIGINT) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM v GROUP BY "column"
