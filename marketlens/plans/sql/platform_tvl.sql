-- TVL of halcyon, meridian and quorra from 2025-10-15 with the change since the previous row.
WITH usdx AS (
  SELECT DISTINCT t.* FROM token_transfers t
  WHERE t.contract_address = (SELECT DISTINCT contract_address FROM platform_contracts WHERE role = 'collateral')
), legs AS (
  SELECT v.platform, CAST(u.block_time AS DATE) AS day, coalesce(u.amount_usd, 0) AS delta
  FROM usdx u JOIN platform_contracts v ON v.role = 'vault' AND u."to" = v.contract_address
  UNION ALL
  SELECT v.platform, CAST(u.block_time AS DATE), -coalesce(u.amount_usd, 0)
  FROM usdx u JOIN platform_contracts v ON v.role = 'vault' AND u."from" = v.contract_address
), series AS (
  SELECT platform, day, sum(sum(delta)) OVER (PARTITION BY platform ORDER BY day) AS tvl
  FROM legs GROUP BY platform, day
)
SELECT day, platform, tvl, tvl - lag(tvl) OVER (PARTITION BY platform ORDER BY day) AS tvl_delta
FROM series WHERE platform IN ('halcyon', 'meridian', 'quorra') AND day >= DATE '2025-10-15'
