-- Daily minted, burned and net USDX issuance with the running change in supply.
WITH usdx AS (
  SELECT DISTINCT t.* FROM token_transfers t
  WHERE t.contract_address = (SELECT DISTINCT contract_address FROM platform_contracts WHERE role = 'collateral')
), amounts AS (
  SELECT CAST(block_time AS DATE) AS day, "from", "to", CAST(amount_raw AS DECIMAL(38, 0)) AS raw FROM usdx
), daily AS (
  SELECT day,
         coalesce(sum(raw) FILTER (WHERE "from" = unhex(repeat('00', 20))), 0) AS minted_raw,
         coalesce(sum(raw) FILTER (WHERE "to" = unhex(repeat('00', 20))), 0) AS burned_raw,
         count(*) AS transfers
  FROM amounts GROUP BY day
)
SELECT day, CAST(minted_raw / 1e18 AS DOUBLE) AS minted, CAST(burned_raw / 1e18 AS DOUBLE) AS burned,
       CAST((minted_raw - burned_raw) / 1e18 AS DOUBLE) AS net,
       CAST(sum(minted_raw - burned_raw) OVER (ORDER BY day) / 1e18 AS DOUBLE) AS supply_change,
       CAST(transfers AS BIGINT) AS transfers
FROM daily
