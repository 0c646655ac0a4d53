-- Daily deposits and withdrawals of each vault, by whether the counterparty trades there.
WITH trader AS (
  SELECT platform, unnest([maker, taker]) AS wallet
  FROM order_fills f JOIN platform_contracts c ON c.contract_address = f.contract_address AND c.role = 'exchange'
), moved AS (
  SELECT DISTINCT t.tx_hash, t.evt_index, t.block_time, t.amount_usd, v.platform,
         CASE WHEN t."to" = v.contract_address THEN 'deposit' ELSE 'withdrawal' END AS direction,
         CASE WHEN t."to" = v.contract_address THEN t."from" ELSE t."to" END AS wallet
  FROM token_transfers t
  JOIN platform_contracts v ON v.role = 'vault' AND v.contract_address IN (t."from", t."to") AND t."from" <> t."to"
  WHERE t.contract_address IN (SELECT contract_address FROM platform_contracts WHERE role = 'collateral')
)
SELECT platform, block_time::DATE AS day, direction,
       CASE WHEN (platform, wallet) IN (SELECT (platform, wallet) FROM trader) THEN 'trader' ELSE 'other' END AS counterparty,
       count(*) AS transfers, sum(amount_usd) AS amount_usd, count(DISTINCT wallet) AS wallets
FROM moved GROUP BY ALL
