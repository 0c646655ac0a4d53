-- What each trader paid into and took out of the vault of a platform it trades on.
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
SELECT platform, wallet, coalesce(sum(amount_usd) FILTER (direction = 'deposit'), 0) AS deposited,
       coalesce(sum(amount_usd) FILTER (direction = 'withdrawal'), 0) AS withdrawn, deposited - withdrawn AS net,
       min(block_time) FILTER (direction = 'deposit') AS first_deposit_at
FROM moved SEMI JOIN trader USING (platform, wallet) GROUP BY platform, wallet
